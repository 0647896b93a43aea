-- uses: hierarchy_paths
SELECT concept_id, 1 + count(below) AS branch_size
FROM (
    SELECT DISTINCT unnest([concept_id_1, concept_id_2]) AS concept_id
    FROM concept_relationship WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
)
LEFT JOIN hierarchy_paths ON above = concept_id
GROUP BY concept_id
