-- uses: mapped_events
SELECT row_number() OVER (
    ORDER BY person_id, procedure_datetime, procedure_source_value, procedure_concept_id, procedure_end_date,
             procedure_end_datetime, procedure_source_concept_id, provider_id, visit_detail_id
) AS procedure_occurrence_id, *
FROM (
    SELECT person_id, concept AS procedure_concept_id, start_ts::DATE AS procedure_date, start_ts AS procedure_datetime,
           coalesce(stop_ts, start_ts)::DATE AS procedure_end_date,
           coalesce(stop_ts, start_ts) AS procedure_end_datetime,
           32827::BIGINT AS procedure_type_concept_id, visit_occurrence_id, visit_detail_id, provider_id,
           source_code AS procedure_source_value, source_concept AS procedure_source_concept_id
    FROM mapped_events WHERE target_domain_id = 'PROCEDURE'
)
