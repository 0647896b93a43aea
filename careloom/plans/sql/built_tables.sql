SELECT unnest(string_split(
    'person location care_site provider observation_period visit_occurrence visit_detail condition_occurrence '
    || 'drug_exposure procedure_occurrence device_exposure measurement observation death payer_plan_period cost '
    || 'condition_era drug_era cdm_source dose_era episode episode_event fact_relationship metadata note note_nlp', ' '
)) AS name
