-- uses: standard_code_map
-- Every mapped, dated condition once for each load by which it had been delivered.
SELECT {'patient': patient, 'load': load} AS subject, target_concept_id AS concept, start_ts::DATE AS first_day,
       greatest(first_day, coalesce(stop_ts::DATE, first_day + 1)) AS last_day
FROM (SELECT *, upper(trim(source_system, ' ')) AS system FROM patient_records WHERE source_file = 'conditions')
JOIN standard_code_map
    ON source_code = code
   AND source_vocabulary_id
       = coalesce(MAP {'SNOMED-CT': 'SNOMED', 'ICD-10-CM': 'ICD10CM', 'ICD10': 'ICD10CM'}[system], system)
JOIN (VALUES (1, DATE '2023-01-01'), (2, DATE '2024-01-01'), (3, DATE 'infinity')) AS loads(load, closing)
    ON received_on < closing
WHERE target_domain_id = 'CONDITION' AND concept != 0 AND first_day IS NOT NULL
