WITH ids AS (SELECT measurement_id AS id, count(*) AS copies FROM cdm_measurement GROUP BY ALL)
SELECT unnest(['original', 'planted', 'repaired']) AS stage, lowest[1] AS kept_id, lowest[2] AS changed_id, row_count,
       distinct_ids - unnest([0, 1, 0]) AS distinct_ids, repeated_ids + unnest([0, 1, 0]) AS repeated_ids
FROM (
    SELECT min(id, 2) FILTER (copies = 1) AS lowest, sum(copies)::BIGINT AS row_count, count(id) AS distinct_ids,
           count(id) FILTER (copies > 1) AS repeated_ids
    FROM ids
)
