-- uses: delivered_rows as model_rows, cells
SELECT rule_id, person_id, table_name, concept_id, count(*) AS record_count
FROM check_rules JOIN cells USING (table_name, field_name)
WHERE check_name = 'repeatedConcept' AND field_name IN ('condition_concept_id', 'visit_concept_id')
  AND value = concept_id::VARCHAR AND person_id IS NOT NULL
GROUP BY ALL
HAVING record_count > 1
