-- uses: build_person, build_location, build_care_site, build_provider, build_observation_period, build_visit_occurrence
-- uses: build_visit_detail, build_condition_occurrence, build_drug_exposure, build_procedure_occurrence
-- uses: build_device_exposure, build_measurement, build_observation, build_death, build_payer_plan_period, build_cost
-- uses: build_condition_era, build_drug_era
-- The rows of a built model as JSON. The tables that stored rules look into have all their declared columns.
SELECT 'cdm_person' AS table_name, NULL::BIGINT AS row_id, to_json(t) AS content FROM (
    SELECT *, NULL AS provider_id, NULL AS care_site_id, 0 AS gender_source_concept_id, 0 AS race_source_concept_id,
           0 AS ethnicity_source_concept_id
    FROM build_person
) AS t
UNION ALL SELECT 'cdm_visit_occurrence', NULL, to_json(t) FROM (
    SELECT *, 0 AS visit_source_concept_id, NULL AS care_site_id, NULL AS admitted_from_concept_id,
           NULL AS admitted_from_source_value, NULL AS discharged_to_concept_id, NULL AS discharged_to_source_value
    FROM build_visit_occurrence
) AS t
UNION ALL SELECT 'cdm_condition_occurrence', NULL, to_json(t) FROM (
    SELECT *, 0 AS condition_status_concept_id, NULL AS stop_reason, NULL AS condition_status_source_value
    FROM build_condition_occurrence
) AS t
UNION ALL SELECT 'cdm_measurement', NULL, to_json(t) FROM (
    SELECT *, NULL AS measurement_time, NULL AS operator_concept_id, NULL AS range_low, NULL AS range_high,
           NULL AS unit_source_concept_id, NULL AS measurement_event_id, NULL AS meas_event_field_concept_id
    FROM build_measurement
) AS t
UNION ALL SELECT 'cdm_location', NULL, to_json(t) FROM build_location AS t
UNION ALL SELECT 'cdm_care_site', NULL, to_json(t) FROM build_care_site AS t
UNION ALL SELECT 'cdm_provider', NULL, to_json(t) FROM build_provider AS t
UNION ALL SELECT 'cdm_observation_period', NULL, to_json(t) FROM build_observation_period AS t
UNION ALL SELECT 'cdm_visit_detail', NULL, to_json(t) FROM build_visit_detail AS t
UNION ALL SELECT 'cdm_drug_exposure', NULL, to_json(t) FROM build_drug_exposure AS t
UNION ALL SELECT 'cdm_procedure_occurrence', NULL, to_json(t) FROM build_procedure_occurrence AS t
UNION ALL SELECT 'cdm_device_exposure', NULL, to_json(t) FROM build_device_exposure AS t
UNION ALL SELECT 'cdm_observation', NULL, to_json(t) FROM build_observation AS t
UNION ALL SELECT 'cdm_death', NULL, to_json(t) FROM build_death AS t
UNION ALL SELECT 'cdm_payer_plan_period', NULL, to_json(t) FROM build_payer_plan_period AS t
UNION ALL SELECT 'cdm_cost', NULL, to_json(t) FROM build_cost AS t
UNION ALL SELECT 'cdm_condition_era', NULL, to_json(t) FROM build_condition_era AS t
UNION ALL SELECT 'cdm_drug_era', NULL, to_json(t) FROM build_drug_era AS t
UNION ALL SELECT 'cdm_cdm_source', NULL, '{"cdm_version_concept_id": 756265}'
