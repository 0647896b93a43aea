-- uses: build_person, build_visit_occurrence, build_condition_occurrence, build_drug_exposure
-- uses: build_procedure_occurrence, build_device_exposure, build_measurement, build_observation
-- How many rows of each built event table violate each check whose findings are traced to raw rows.
WITH events(table_name, person, visit, main_concept, begins, ends) AS (
    SELECT 'condition_occurrence', person_id, visit_occurrence_id, condition_concept_id, condition_start_date,
           condition_end_date
    FROM build_condition_occurrence
    UNION ALL
    SELECT 'drug_exposure', person_id, visit_occurrence_id, drug_concept_id, drug_exposure_start_date,
           drug_exposure_end_date
    FROM build_drug_exposure
    UNION ALL
    SELECT 'procedure_occurrence', person_id, visit_occurrence_id, procedure_concept_id, procedure_date,
           procedure_end_date
    FROM build_procedure_occurrence
    UNION ALL
    SELECT 'device_exposure', person_id, visit_occurrence_id, device_concept_id, device_exposure_start_date,
           device_exposure_end_date
    FROM build_device_exposure
    UNION ALL
    SELECT 'measurement', person_id, visit_occurrence_id, measurement_concept_id, measurement_date, NULL
    FROM build_measurement
    UNION ALL
    SELECT 'observation', person_id, visit_occurrence_id, observation_concept_id, observation_date, NULL
    FROM build_observation
), verdicts AS (
    SELECT table_name, begins IS NULL AS isRequired, begins > ends AS plausibleStartBeforeEnd,
           EXISTS (FROM build_person WHERE person_id = person AND birth_datetime > begins) AS plausibleAfterBirth,
           EXISTS (
               FROM build_visit_occurrence
               WHERE visit_occurrence_id = visit AND (begins < visit_start_date - 7 OR begins > visit_end_date + 7)
           ) AS withinVisitDates,
           main_concept != 0 AND main_concept NOT IN (
               SELECT concept_id FROM concept WHERE standard_concept = 'S' AND invalid_reason IS NULL
           ) AS isStandardValidConcept
    FROM events
)
SELECT table_name, check_name, count(*) AS violations
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE violated)
WHERE violated GROUP BY ALL
