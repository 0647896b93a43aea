-- uses: trace_marked_observations, trace_marked_medications, build_observation_period, build_observation
-- The id that each of the six standard defects changes.
SELECT *, split_part(issue_code, '_', 1) AS severity, id_column || '=' || row_id AS row_identifier
FROM (
    SELECT 'convention_measurement_fk_domain' AS issue_code, 'MEASUREMENT' AS table_name, 'measurement_id' AS id_column,
           measurement_id AS row_id
    FROM trace_marked_observations
    UNION
    SELECT 'convention_drug_is_standard_valid_concept', 'DRUG_EXPOSURE', 'drug_exposure_id', drug_exposure_id
    FROM trace_marked_medications
    UNION
    SELECT 'fatal_visit_end_date_required', 'VISIT_OCCURRENCE', 'visit_occurrence_id', min(visit_occurrence_id)
    FROM build_visit_occurrence WHERE visit_end_date IS NOT NULL
    UNION
    SELECT 'fatal_observation_period_overlap', 'OBSERVATION_PERIOD', 'person_id', min(person_id)
    FROM build_observation_period
    UNION
    SELECT 'characterization_observation_within_visit_dates', 'OBSERVATION', 'observation_id',
           unnest(min(observation_id, 10))
    FROM build_observation SEMI JOIN build_visit_occurrence USING (visit_occurrence_id)
    UNION
    SELECT 'characterization_drug_start_before_end', 'DRUG_EXPOSURE', 'drug_exposure_id',
           unnest(min(drug_exposure_id, 10))
    FROM build_drug_exposure WHERE drug_exposure_end_date IS NOT NULL
)
