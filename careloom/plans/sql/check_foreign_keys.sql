-- uses: delivered_rows as model_rows, cells
SELECT table_name, field_name, row_id, missing_value
FROM (SELECT *, TRY_CAST(value AS BIGINT) AS missing_value FROM cells WHERE value IS NOT NULL)
WHERE CASE
    WHEN field_name = 'person_id' THEN NOT EXISTS (FROM cdm_person WHERE person_id = missing_value)
    WHEN field_name LIKE '%visit_occurrence_id'
        THEN NOT EXISTS (FROM cdm_visit_occurrence WHERE visit_occurrence_id = missing_value)
    WHEN field_name LIKE '%concept_id' THEN NOT EXISTS (FROM concept WHERE concept_id = missing_value)
END
