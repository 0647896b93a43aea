-- uses: build_condition_occurrence
SELECT person_id AS subject, condition_concept_id AS concept, condition_start_date AS first_day,
       greatest(first_day, coalesce(condition_end_date, first_day + 1)) AS last_day
FROM build_condition_occurrence
WHERE concept != 0
