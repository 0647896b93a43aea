-- The rows of a model export as JSON, so that rules can name their columns.
SELECT 'cdm_person' AS table_name, person_id AS row_id, to_json(t) AS content FROM cdm_person AS t
UNION ALL SELECT 'cdm_visit_occurrence', visit_occurrence_id, to_json(t) FROM cdm_visit_occurrence AS t
UNION ALL SELECT 'cdm_condition_occurrence', condition_occurrence_id, to_json(t) FROM cdm_condition_occurrence AS t
UNION ALL SELECT 'cdm_measurement', measurement_id, to_json(t) FROM cdm_measurement AS t
