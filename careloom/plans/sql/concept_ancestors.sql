-- uses: hierarchy_paths
SELECT concept_id AS ancestor_concept_id, concept_id AS descendant_concept_id, 0 AS min_levels_of_separation
FROM concept
UNION ALL
SELECT above, below, levels
FROM hierarchy_paths
WHERE above IN (SELECT concept_id FROM concept) AND below IN (SELECT concept_id FROM concept)
