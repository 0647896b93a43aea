SELECT source_file, patient AS patient_id, encounter AS encounter_id, start_ts, ended AS stop_ts,
       start_ts::DATE AS start_date, ended::DATE AS end_date, code AS source_code,
       coalesce(fixed_vocabulary, renamed, system) AS source_vocabulary_id,
       if(source_file = 'medications', dispenses, NULL) AS quantity,
       if(source_file = 'devices', udi, NULL) AS unique_device_id
FROM (
    SELECT *, upper(trim(source_system, ' ')) AS system, if(source_file = 'immunizations', NULL, stop_ts) AS ended
    FROM patient_records
)
JOIN (
    VALUES ('conditions', NULL), ('allergies', NULL), ('medications', 'RXNORM'), ('immunizations', 'CVX'),
           ('procedures', 'SNOMED'), ('devices', 'SNOMED')
) AS files(source_file, fixed_vocabulary) USING (source_file)
LEFT JOIN (
    VALUES ('conditions', 'SNOMED-CT', 'SNOMED'), ('allergies', 'SNOMED-CT', 'SNOMED'),
           ('conditions', 'ICD-10-CM', 'ICD10CM')
) AS spellings(source_file, system, renamed) USING (source_file, system)
