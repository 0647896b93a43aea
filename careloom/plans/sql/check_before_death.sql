SELECT source, patient, code, event_ts, death_date, event_ts::DATE - death_date AS days_after
FROM (
    SELECT 'encounters' AS source, patient, code, start_ts AS event_ts FROM encounters
    UNION ALL SELECT 'observations', patient, code, observation_ts FROM observations
    UNION ALL SELECT source_file, patient, code, start_ts FROM patient_records
)
JOIN (
    SELECT patient, min(start_ts)::DATE AS death_date
    FROM encounters WHERE code = '308646001' AND reasoncode IS NOT NULL GROUP BY ALL
) USING (patient)
WHERE days_after > 60
