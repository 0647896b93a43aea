-- uses: person_ids, standard_code_map
SELECT person_id, start_ts::DATE AS death_date, start_ts AS death_datetime, 32817::BIGINT AS death_type_concept_id,
       coalesce(target_concept_id, 0) AS cause_concept_id, reasoncode AS cause_source_value,
       coalesce(source_concept_id, 0) AS cause_source_concept_id
FROM encounters
JOIN person_ids ON patient_id = patient
LEFT JOIN standard_code_map
    ON [source_code, source_vocabulary_id, target_vocabulary_id, target_domain_id]
       = [upper(reasoncode), 'SNOMED', 'SNOMED', 'CONDITION']
WHERE code = '308646001' AND reasoncode IS NOT NULL
