-- uses: text_numbers
SELECT patient AS patient_id, encounter AS encounter_id, observation_ts, observation_ts::DATE AS observation_date,
       lower(trim(category, ' ')) AS category, code AS source_code, 'LOINC' AS source_vocabulary_id,
       trim(units, ' ') AS unit_source_value, trim(value_type, ' ') AS value_type,
       number AS numeric_value, value_text AS value_source_value
FROM observations LEFT JOIN text_numbers ON text = value_text
