-- uses: delivered_rows as model_rows, cells
SELECT table_name, field_name, row_id, person_id, TRY_CAST(value AS TIMESTAMP) AS event_value, birth_datetime
FROM cells JOIN cdm_person USING (person_id)
WHERE table_name != 'cdm_person' AND field_name SIMILAR TO '.*_date(time)?' AND event_value < birth_datetime
