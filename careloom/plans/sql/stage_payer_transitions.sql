SELECT patient AS patient_id, memberid AS member_id, start_ts::DATE AS start_date, stop_ts::DATE AS end_date,
       payer AS payer_id, NULL::VARCHAR AS secondary_payer_id, NULL::VARCHAR AS plan_ownership,
       NULL::VARCHAR AS owner_name
FROM patient_records
WHERE source_file = 'payer_transitions'
