-- uses: mapped_events
SELECT row_number() OVER (
    ORDER BY person_id, drug_exposure_start_datetime, drug_source_value, days_supply, drug_concept_id,
             drug_exposure_end_date, drug_exposure_end_datetime, drug_source_concept_id, drug_type_concept_id,
             provider_id, quantity, visit_detail_id
) AS drug_exposure_id, *
FROM (
    SELECT person_id, concept AS drug_concept_id, start_ts::DATE AS drug_exposure_start_date,
           start_ts AS drug_exposure_start_datetime, coalesce(stop_ts, start_ts)::DATE AS drug_exposure_end_date,
           coalesce(stop_ts, start_ts) AS drug_exposure_end_datetime,
           if(source_file = 'medications', 32838, 32827)::BIGINT AS drug_type_concept_id, quantity,
           coalesce(drug_exposure_end_date - drug_exposure_start_date, 0) AS days_supply,
           visit_occurrence_id, visit_detail_id, provider_id, source_code AS drug_source_value,
           source_concept AS drug_source_concept_id
    FROM mapped_events WHERE target_domain_id = 'DRUG'
)
