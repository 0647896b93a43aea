-- uses: mapped_events
SELECT row_number() OVER (
    ORDER BY person_id, condition_start_datetime, condition_source_value, condition_concept_id, condition_end_date,
             condition_end_datetime, condition_source_concept_id, provider_id, visit_detail_id
) AS condition_occurrence_id, *
FROM (
    SELECT person_id, concept AS condition_concept_id, start_ts::DATE AS condition_start_date,
           start_ts AS condition_start_datetime, stop_ts::DATE AS condition_end_date, stop_ts AS condition_end_datetime,
           32827::BIGINT AS condition_type_concept_id, visit_occurrence_id, visit_detail_id, provider_id,
           source_code AS condition_source_value, source_concept AS condition_source_concept_id
    FROM mapped_events WHERE target_domain_id = 'CONDITION'
)
