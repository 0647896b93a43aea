WITH files AS (
    SELECT unnest([
        'observations', 'conditions', 'medications', 'procedures', 'immunizations', 'devices', 'allergies'
    ]) AS name
), tests(table_name, column_name, test) AS (
    SELECT name, 'patient', unnest(['not_null', 'relationships'])
    FROM (FROM files UNION ALL VALUES ('encounters'), ('payer_transitions'))
    UNION ALL SELECT name, 'encounter', 'relationships' FROM files
    UNION ALL
    VALUES ('patients', 'id', 'not_null'), ('encounters', 'id', 'not_null'), ('encounters', 'id', 'unique'),
           ('payer_transitions', 'payer', 'relationships')
), tested(table_name, column_name, value) AS (
    SELECT 'patients', 'id', id FROM patients
    UNION ALL SELECT 'encounters', unnest(['id', 'patient']), unnest([id, patient]) FROM encounters
    UNION ALL SELECT 'observations', unnest(['patient', 'encounter']), unnest([patient, encounter]) FROM observations
    UNION ALL
    SELECT source_file, unnest(['patient', 'encounter', 'payer']), unnest([patient, encounter, payer])
    FROM patient_records
), parents(column_name, value, known) AS (
    SELECT 'patient', id, true FROM patients
    UNION SELECT 'encounter', id, true FROM encounters
    UNION SELECT 'payer', id, true FROM registries WHERE source_file = 'payers'
)
SELECT table_name, column_name, test, coalesce(sum(copies), 0)::BIGINT AS rows_tested,
       coalesce(CASE test
           WHEN 'not_null' THEN sum(copies) FILTER (value IS NULL)
           WHEN 'unique' THEN count(value) FILTER (copies > 1)
           ELSE sum(copies) FILTER (value IS NOT NULL AND known IS NULL)
       END, 0)::BIGINT AS failures
FROM tests
LEFT JOIN (SELECT *, count(*) AS copies FROM tested GROUP BY ALL) USING (table_name, column_name)
LEFT JOIN parents USING (column_name, value)
GROUP BY table_name, column_name, test
