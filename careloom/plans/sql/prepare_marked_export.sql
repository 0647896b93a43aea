(
    SELECT 'observations' AS raw_table, observation_ts AS event_ts, patient, encounter, code AS old_code,
           '72166-2' AS new_code, 'Recoded observation [fkDomain issue]' AS description,
           (SELECT count(*) FROM observations) AS rows_written
    FROM observations WHERE code = '8302-2'
    ORDER BY event_ts, patient, encounter LIMIT 8
)
UNION ALL
(
    SELECT source_file, start_ts, patient, encounter, code, '1870230', 'Recoded medication [standard validity issue]',
           (SELECT count(*) FROM patient_records)
    FROM patient_records WHERE source_file = 'medications' AND code = '314231'
    ORDER BY start_ts, patient, encounter LIMIT 6
)
