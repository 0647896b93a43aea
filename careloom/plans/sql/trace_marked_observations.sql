-- uses: build_measurement, build_visit_occurrence
WITH traced AS (
    SELECT measurement_id, measurement_concept_id AS old_concept_id, patient AS raw_patient, encounter AS raw_encounter,
           observation_ts AS raw_start, code AS raw_code, description AS raw_description
    FROM observations
    JOIN person_ids ON patient_id = patient
    JOIN (SELECT DISTINCT person_id, visit_source_value AS encounter, visit_occurrence_id FROM build_visit_occurrence)
        USING (person_id, encounter)
    JOIN (SELECT DISTINCT ON (person_id, visit_occurrence_id) * FROM build_measurement ORDER BY measurement_id)
        USING (person_id, visit_occurrence_id)
    WHERE contains(description, '[fkDomain issue]')
)
SELECT measurement_id, old_concept_id,
       (SELECT concept_id FROM traced JOIN concept ON concept_code = raw_code AND domain_id != 'Measurement'
        ORDER BY measurement_id, concept_id LIMIT 1) AS new_concept_id,
       COLUMNS('^raw_')
FROM traced
