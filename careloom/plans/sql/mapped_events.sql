-- uses: stage_patient_records, stage_observations, person_ids, encounter_context, standard_code_map, source_code_map
-- Each listed patient's records once for every domain that their file feeds, with concepts and context.
WITH feeds(source_file, target_domain_id, by_source_map) AS (
    VALUES ('conditions', 'CONDITION', false), ('medications', 'DRUG', false), ('immunizations', 'DRUG', false),
           ('procedures', 'PROCEDURE', true), ('devices', 'DEVICE', true),
           ('observations', 'MEASUREMENT', false), ('procedures', 'MEASUREMENT', false),
           ('observations', 'OBSERVATION', true), ('allergies', 'OBSERVATION', true),
           ('conditions', 'OBSERVATION', true)
), records AS (
    SELECT * REPLACE (
        if(target_domain_id = 'CONDITION' AND source_vocabulary_id = 'ICD10', 'ICD10CM', source_vocabulary_id)
            AS source_vocabulary_id
    )
    FROM (
        FROM stage_patient_records
        UNION ALL BY NAME
        SELECT *, 'observations' AS source_file, observation_ts AS start_ts FROM stage_observations
    )
    JOIN feeds USING (source_file)
)
SELECT records.*, person_id, visit_occurrence_id, 1000000 + visit_occurrence_id AS visit_detail_id, provider_id,
       coalesce(standard.target_concept_id, 0) AS concept,
       coalesce(if(by_source_map, own.source_concept_id, standard.source_concept_id), 0) AS source_concept
FROM records
JOIN person_ids USING (patient_id)
LEFT JOIN encounter_context USING (encounter_id)
LEFT JOIN standard_code_map AS standard USING (source_code, source_vocabulary_id, target_domain_id)
LEFT JOIN (SELECT *, true AS by_source_map FROM source_code_map) AS own
    USING (source_code, source_vocabulary_id, by_source_map)
