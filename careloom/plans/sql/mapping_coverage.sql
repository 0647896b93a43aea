-- uses: stage_patient_records, standard_code_map
WITH coded AS (
    SELECT 'observations' AS source, code AS source_code, 'LOINC' AS source_vocabulary_id FROM observations
    UNION ALL SELECT 'encounters', code, 'SNOMED' FROM encounters
    UNION ALL
    SELECT source_file, source_code,
           if(source_file = 'conditions' AND source_vocabulary_id = 'ICD10', 'ICD10CM', source_vocabulary_id)
    FROM stage_patient_records
)
SELECT source, coalesce(target_domain_id, 'UNMAPPED') AS domain, count(*) AS row_count,
       count(DISTINCT source_code) AS code_count, count(*) / max(source_rows) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY source) AS source_rows FROM coded)
LEFT JOIN (SELECT DISTINCT source_code, source_vocabulary_id, target_domain_id FROM standard_code_map)
    USING (source_code, source_vocabulary_id)
GROUP BY ALL
