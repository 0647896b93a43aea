-- Walks forward from the visits where chains end; whatever is never reached lies on or leads into a loop.
WITH RECURSIVE links AS (
    SELECT visit_occurrence_id, min(preceding_visit_occurrence_id) AS link
    FROM cdm_visit_occurrence WHERE visit_occurrence_id IS NOT NULL GROUP BY ALL
), reached AS (
    SELECT visit_occurrence_id, if(link IS NULL, 'complete', 'broken') AS ending, visit_occurrence_id AS first_visit_id,
           0::BIGINT AS depth
    FROM links WHERE link IS NULL OR link NOT IN (SELECT visit_occurrence_id FROM links)
    UNION ALL
    SELECT links.visit_occurrence_id, ending, first_visit_id, depth + 1
    FROM links JOIN reached ON link = reached.visit_occurrence_id
)
SELECT visit_occurrence_id, coalesce(ending, 'loop') AS outcome, first_visit_id, depth
FROM links LEFT JOIN reached USING (visit_occurrence_id)
