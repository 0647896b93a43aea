-- uses: main_concepts
SELECT table_name, field_name, row_id, concept_id, concept_name, expected_domain, domain_id AS actual_domain
FROM main_concepts JOIN concept USING (concept_id)
WHERE actual_domain != expected_domain
