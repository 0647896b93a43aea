SELECT person_id, count(*) AS condition_rows, count(DISTINCT condition_concept_id) AS concepts
FROM cdm_condition_occurrence ANTI JOIN cdm_condition_era USING (person_id)
WHERE condition_concept_id != 0 AND person_id IS NOT NULL
GROUP BY person_id
