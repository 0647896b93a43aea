SELECT received_on, count(*) AS row_count, count(*) - count(observation_ts) AS missing_time,
       count(*) - count(encounter) AS missing_encounter,
       count(*) FILTER (patient NOT IN (SELECT id FROM patients)) AS unknown_patient,
       count(*) - count(*) FILTER (code IN (SELECT concept_code FROM concept WHERE vocabulary_id = 'LOINC'))
           AS unknown_code,
       count(*) FILTER (received_on - observation_ts::DATE > 30) AS late_rows,
       count(*) FILTER (sending > 1) AS resent_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY observation_ts, patient, encounter, category, code, description, value_text, units, value_type
        ORDER BY received_on
    ) AS sending
    FROM observations
)
GROUP BY received_on
