-- uses: delivered_rows as model_rows, cells
SELECT table_name, field_name, row_id, person_id
FROM cells
WHERE value IS NULL AND (
    field_name IN (table_name[5:] || '_id', 'person_id', 'year_of_birth', 'visit_end_date', 'measurement_date')
    OR field_name SIMILAR TO '(gender|race|ethnicity|visit|condition|measurement)(_type)?_concept_id|.*_start_date'
)
