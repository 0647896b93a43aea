-- uses: mapped_events
SELECT row_number() OVER (
    ORDER BY person_id, observation_datetime, observation_concept_id = 0, observation_concept_id,
             observation_source_concept_id, observation_source_value, observation_type_concept_id, provider_id,
             unit_source_value, value_as_string, visit_detail_id
) AS observation_id, *
FROM (
    SELECT person_id, concept AS observation_concept_id, start_ts::DATE AS observation_date,
           start_ts AS observation_datetime,
           if(source_file = 'allergies', 32827, 38000280)::BIGINT AS observation_type_concept_id,
           value_source_value[:50] AS value_as_string, unit_source_value,
           visit_occurrence_id, visit_detail_id, provider_id,
           source_code AS observation_source_value, source_concept AS observation_source_concept_id
    FROM mapped_events WHERE target_domain_id = 'OBSERVATION'
)
