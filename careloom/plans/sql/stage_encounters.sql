SELECT id AS encounter_id, patient AS patient_id, provider AS provider_source_value,
       organization AS organization_id, payer AS payer_id, start_ts, stop_ts,
       start_ts::DATE AS start_date, stop_ts::DATE AS end_date, lower(trim(encounterclass, ' ')) AS encounter_class,
       code AS source_code, 'SNOMED' AS source_vocabulary_id, base_encounter_cost AS base_cost,
       total_claim_cost AS total_cost, payer_coverage, reasoncode AS reason_code
FROM encounters
