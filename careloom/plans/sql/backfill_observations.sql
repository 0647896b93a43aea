-- uses: stage_observations
SELECT coalesce(strftime(observation_ts, '%Y-%m'), 'unknown') AS month, count(*) AS row_count,
       count(DISTINCT patient_id) AS patient_count, count(numeric_value) AS numeric_rows
FROM stage_observations
GROUP BY ALL
