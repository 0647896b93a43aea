-- uses: stage_patient_records, standard_code_map, drug_ingredients
SELECT ingredient AS ingredient_concept_id, ingredient_name, count(DISTINCT record) AS record_count,
       count(DISTINCT patient_id) AS patient_count
FROM (SELECT *, row_number() OVER () AS record FROM stage_patient_records)
JOIN standard_code_map USING (source_code, source_vocabulary_id)
JOIN drug_ingredients ON drug = target_concept_id
WHERE source_file IN ('medications', 'immunizations') AND target_domain_id = 'DRUG'
GROUP BY ALL
