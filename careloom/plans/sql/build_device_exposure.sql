-- uses: mapped_events
SELECT row_number() OVER (
    ORDER BY person_id, device_exposure_start_datetime, device_source_value, device_concept_id,
             device_exposure_end_date, device_exposure_end_datetime, device_source_concept_id, provider_id,
             unique_device_id, visit_detail_id
) AS device_exposure_id, *
FROM (
    SELECT person_id, concept AS device_concept_id, start_ts::DATE AS device_exposure_start_date,
           start_ts AS device_exposure_start_datetime, stop_ts::DATE AS device_exposure_end_date,
           stop_ts AS device_exposure_end_datetime, 32827::BIGINT AS device_type_concept_id, unique_device_id,
           visit_occurrence_id, visit_detail_id, provider_id, source_code AS device_source_value,
           source_concept AS device_source_concept_id
    FROM mapped_events WHERE target_domain_id = 'DEVICE'
)
