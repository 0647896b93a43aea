-- uses: stage_payer_transitions, person_ids
SELECT row_number() OVER (ORDER BY person_id, start_date, coalesce(end_date, start_date), payer_id)
           AS payer_plan_period_id,
       person_id, start_date AS payer_plan_period_start_date,
       coalesce(end_date, start_date) AS payer_plan_period_end_date,
       payer_id AS payer_source_value,
       (SELECT full_name FROM registries WHERE source_file = 'payers' AND id = payer_id) AS plan_source_value,
       0::BIGINT AS payer_concept_id, 0::BIGINT AS plan_concept_id
FROM stage_payer_transitions JOIN person_ids USING (patient_id)
