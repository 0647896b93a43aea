SELECT table_name, row_id, visit_occurrence_id, event_date, visit_start_date, visit_end_date
FROM (
    SELECT 'cdm_measurement' AS table_name, measurement_id AS row_id, visit_occurrence_id,
           measurement_date AS event_date
    FROM cdm_measurement
    UNION ALL
    SELECT 'cdm_condition_occurrence', condition_occurrence_id, visit_occurrence_id, condition_start_date
    FROM cdm_condition_occurrence
)
JOIN cdm_visit_occurrence USING (visit_occurrence_id)
WHERE visit_start_date - event_date > 7 OR event_date - visit_end_date > 7
