SELECT code.concept_code AS source_code, upper(trim(code.vocabulary_id, ' ')) AS source_vocabulary_id,
       concept_id_1 AS source_concept_id, concept_id_2 AS target_concept_id, goal.concept_name AS target_concept_name,
       upper(trim(goal.vocabulary_id, ' ')) AS target_vocabulary_id,
       upper(trim(goal.domain_id, ' ')) AS target_domain_id,
       upper(trim(goal.concept_class_id, ' ')) AS target_concept_class_id
FROM concept_relationship AS link
JOIN concept AS code ON code.concept_id = concept_id_1
JOIN concept AS goal ON goal.concept_id = concept_id_2
WHERE relationship_id = 'Maps to' AND link.invalid_reason IS NULL AND upper(trim(goal.standard_concept, ' ')) = 'S'
  AND source_vocabulary_id IN ('SNOMED', 'ICD10CM', 'RXNORM', 'LOINC', 'UCUM', 'CVX')
