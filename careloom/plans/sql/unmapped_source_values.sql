SELECT field_name, source_value, count(*) FILTER (mapped_to = 0) AS unmapped_rows, count(*) AS all_rows,
       count(DISTINCT person_id) FILTER (mapped_to = 0) AS persons,
       row_number() OVER (PARTITION BY field_name ORDER BY unmapped_rows DESC, source_value) AS priority
FROM (
    SELECT 'unit_source_value' AS field_name, unit_source_value AS source_value, unit_concept_id AS mapped_to, person_id
    FROM cdm_measurement
    UNION ALL
    SELECT 'measurement_source_value', measurement_source_value, measurement_concept_id, person_id FROM cdm_measurement
    UNION ALL
    SELECT 'condition_source_value', condition_source_value, condition_concept_id, person_id
    FROM cdm_condition_occurrence
)
WHERE source_value IS NOT NULL
GROUP BY field_name, source_value
HAVING unmapped_rows > 0
