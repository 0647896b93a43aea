-- uses: delivered_rows
-- The rows of a model export with its deaths, periods and eras.
FROM delivered_rows
UNION ALL SELECT 'cdm_death', person_id, to_json(t) FROM cdm_death AS t
UNION ALL SELECT 'cdm_observation_period', observation_period_id, to_json(t) FROM cdm_observation_period AS t
UNION ALL SELECT 'cdm_condition_era', condition_era_id, to_json(t) FROM cdm_condition_era AS t
