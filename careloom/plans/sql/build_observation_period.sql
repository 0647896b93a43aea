-- uses: person_ids
SELECT rank() OVER (ORDER BY person_id) AS observation_period_id, person_id,
       min(start_ts)::DATE AS observation_period_start_date,
       max(coalesce(stop_ts, start_ts))::DATE AS observation_period_end_date, 32882::BIGINT AS period_type_concept_id
FROM encounters JOIN person_ids ON patient_id = patient
GROUP BY person_id
