-- The eras of `spans` (subject, concept, first_day, last_day), which the using statement provides.
WITH ordered AS (
    SELECT *, lag(last_day) OVER in_turn AS previous_day, row_number() OVER in_turn AS turn
    FROM spans
    WINDOW in_turn AS (PARTITION BY subject, concept ORDER BY first_day, last_day)
), grouped AS (
    SELECT *, max(turn) FILTER (previous_day IS NULL OR first_day - previous_day > 30)
              OVER (PARTITION BY subject, concept ORDER BY turn) AS opener
    FROM ordered
)
SELECT subject, concept, min(first_day) AS era_start, max(last_day) AS era_end, count(*) AS members,
       greatest(era_end - era_start - sum(last_day - first_day), 0)::BIGINT AS idle_days,
       row_number() OVER (ORDER BY subject, concept, era_start, era_end, members) AS era_id
FROM grouped
GROUP BY subject, concept, opener
