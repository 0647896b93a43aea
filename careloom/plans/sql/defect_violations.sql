-- uses: planted_rows
-- Each id that one of the six checks looks at, and whether it violates: with all defects `in_place`,
-- just `before_repair` of its own stage, and `after_repair`.
WITH planted AS (SELECT issue_code, row_id, true AS planted FROM planted_rows),
visits AS (
    SELECT * EXCLUDE (planted), planted IS TRUE AS planted, if(planted, NULL, visit_end_date) AS current_end
    FROM (
        SELECT *, 'fatal_visit_end_date_required' AS issue_code, visit_occurrence_id AS row_id
        FROM build_visit_occurrence
    )
    NATURAL LEFT JOIN planted
), concept_rows AS (
    SELECT 'convention_measurement_fk_domain' AS issue_code, measurement_id AS row_id, person_id,
           measurement_concept_id AS own, if(raw_encounter IS NULL, own, new_concept_id) AS concept_id, raw_encounter
    FROM build_measurement LEFT JOIN trace_marked_observations USING (measurement_id)
    UNION
    SELECT 'convention_drug_is_standard_valid_concept', drug_exposure_id, person_id, drug_concept_id,
           if(raw_encounter IS NULL, drug_concept_id, new_concept_id), raw_encounter
    FROM build_drug_exposure LEFT JOIN trace_marked_medications USING (drug_exposure_id)
), faulty_concepts AS (
    SELECT 'convention_measurement_fk_domain', concept_id FROM concept WHERE domain_id != 'Measurement'
    UNION ALL
    SELECT 'convention_drug_is_standard_valid_concept', concept_id
    FROM concept WHERE concept_id != 0 AND (standard_concept IS DISTINCT FROM 'S' OR invalid_reason IS NOT NULL)
), simple AS (
    SELECT issue_code, row_id, person_id, current_end IS NULL AS before_repair, visit_end_date IS NULL AS after_repair
    FROM visits
    UNION ALL BY NAME
    SELECT issue_code, row_id, person_id, observation_period_start_date <= observation_period_end_date AS before_repair
    FROM build_observation_period JOIN planted ON row_id = person_id AND issue_code = 'fatal_observation_period_overlap'
    UNION ALL BY NAME
    SELECT * EXCLUDE (own), (issue_code, concept_id) IN (FROM faulty_concepts) AS before_repair,
           (issue_code, own) IN (FROM faulty_concepts) AS after_repair
    FROM concept_rows
    UNION ALL BY NAME
    SELECT issue_code, row_id, person_id, drug_exposure_end_date < drug_exposure_start_date AS after_repair,
           if(planted, drug_exposure_start_date IS NOT NULL, after_repair) AS before_repair
    FROM (
        SELECT *, 'characterization_drug_start_before_end' AS issue_code, drug_exposure_id AS row_id
        FROM build_drug_exposure
    )
    NATURAL LEFT JOIN planted
), dated AS (
    SELECT o.*, visit_start_date - 7 AS earliest, visit_end_date + 7 AS latest, current_end + 7 AS current_latest,
           if(o.planted, current_end + 30, observation_date) AS current_day
    FROM (
        FROM (
            SELECT *, 'characterization_observation_within_visit_dates' AS issue_code, observation_id AS row_id
            FROM build_observation
        )
        NATURAL LEFT JOIN planted
    ) AS o
    JOIN visits USING (visit_occurrence_id)
)
SELECT *, before_repair AS in_place FROM simple
UNION ALL BY NAME
SELECT issue_code, row_id, person_id, bool_or(current_day < earliest OR current_day > current_latest) AS in_place,
       bool_or(current_day < earliest OR current_day > latest) AS before_repair,
       bool_or(observation_date < earliest OR observation_date > latest) AS after_repair
FROM dated
GROUP BY ALL
