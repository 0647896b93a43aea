-- uses: encounter_visit_links
SELECT rank() OVER (ORDER BY visit_occurrence_id, id) AS cost_id, visit_occurrence_id AS cost_event_id,
       'Visit Occurrence' AS cost_domain_id, 50387063::BIGINT AS cost_type_concept_id, 0::BIGINT AS currency_concept_id,
       base_encounter_cost AS total_charge, total_claim_cost AS total_cost, payer_coverage AS total_paid,
       total_cost - total_paid AS paid_coinsurance
FROM encounters JOIN encounter_visit_links ON encounter_id = id
