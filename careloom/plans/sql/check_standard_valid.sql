-- uses: main_concepts
SELECT table_name, field_name, row_id, concept_id,
       CASE WHEN domain_id IS NULL THEN 'unknown' WHEN standard_concept IS DISTINCT FROM 'S' THEN 'non_standard'
            WHEN invalid_reason IS NOT NULL THEN 'invalid' END AS reason
FROM main_concepts LEFT JOIN concept USING (concept_id)
WHERE concept_id != 0 AND reason IS NOT NULL
