-- uses: text_numbers, standard_code_map
SELECT patient, encounter, observation_ts AS measurement_datetime,
       coalesce(target_concept_id, 0) AS measurement_concept_id,
       code AS measurement_source_value, number AS value_as_number, trim(units, ' ') AS unit_source_value, received_on
FROM observations
LEFT JOIN text_numbers ON text = value_text
LEFT JOIN (FROM standard_code_map WHERE (source_vocabulary_id, target_domain_id) = ('LOINC', 'MEASUREMENT'))
    ON source_code = code
WHERE patient IN (SELECT id FROM patients)
