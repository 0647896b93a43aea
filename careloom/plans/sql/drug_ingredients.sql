-- uses: concept_ancestors
SELECT descendant_concept_id AS drug, concept_id AS ingredient, concept_name AS ingredient_name
FROM concept_ancestors JOIN concept ON concept_id = ancestor_concept_id
WHERE (vocabulary_id, concept_class_id) = ('RxNorm', 'Ingredient') AND drug != 0
