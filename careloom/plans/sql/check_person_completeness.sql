-- uses: delivered_rows as model_rows, cells
SELECT table_name, person_id, person_source_value
FROM (
    SELECT *, unnest(['cdm_visit_occurrence', 'cdm_condition_occurrence', 'cdm_measurement']) AS table_name
    FROM cdm_person
)
ANTI JOIN cells USING (table_name, person_id)
