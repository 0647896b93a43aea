-- The shortest way up from every id that has a valid parent, found level by level.
WITH RECURSIVE parents AS (
    SELECT concept_id_1 AS child, concept_id_2 AS parent
    FROM concept_relationship WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
), walk(below, above, levels) USING KEY (below, above) AS (
    SELECT DISTINCT child, child, 0 FROM parents
    UNION ALL
    SELECT DISTINCT walk.below, parent, walk.levels + 1
    FROM walk JOIN parents ON child = walk.above
    ANTI JOIN recurring.walk AS seen ON seen.below = walk.below AND seen.above = parent
)
FROM walk WHERE levels > 0
