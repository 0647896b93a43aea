-- uses: hierarchy_paths
WITH mapped AS (SELECT condition_concept_id AS below, person_id FROM cdm_condition_occurrence WHERE below != 0)
SELECT above AS concept_id, count(*) FILTER (above = below) AS own_rows, count(*) AS total_rows,
       count(DISTINCT person_id) AS persons
FROM (
    SELECT *, below AS above FROM mapped
    UNION ALL SELECT mapped.*, above FROM mapped JOIN hierarchy_paths USING (below)
)
GROUP BY ALL
