SELECT person_id, a.visit_occurrence_id AS first_id, b.visit_occurrence_id AS second_id,
       a.visit_start_date AS first_start_date, a.visit_end_date AS first_end_date,
       b.visit_start_date AS second_start_date, b.visit_end_date AS second_end_date
FROM cdm_visit_occurrence AS a JOIN cdm_visit_occurrence AS b USING (person_id)
WHERE first_id < second_id AND first_start_date <= second_end_date AND second_start_date <= first_end_date
