SELECT concept_code AS source_code, upper(trim(vocabulary_id, ' ')) AS source_vocabulary_id,
       concept_id AS source_concept_id, concept_name AS source_code_description,
       upper(trim(domain_id, ' ')) AS source_domain_id, concept_id AS target_concept_id
FROM concept
WHERE coalesce(invalid_reason, '') = ''
