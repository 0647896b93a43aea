-- uses: build_drug_exposure, build_visit_occurrence
SELECT drug_exposure_id, drug_concept_id AS old_concept_id,
       (SELECT min(concept_id) FROM concept
        WHERE (domain_id, standard_concept, invalid_reason) IS NOT DISTINCT FROM ('Drug', 'C', NULL)) AS new_concept_id,
       patient AS raw_patient, encounter AS raw_encounter, start_ts AS raw_start, code AS raw_code,
       description AS raw_description
FROM patient_records
JOIN person_ids ON patient_id = patient
JOIN build_drug_exposure USING (person_id)
SEMI JOIN (SELECT visit_occurrence_id, visit_source_value AS encounter FROM build_visit_occurrence)
    USING (visit_occurrence_id, encounter)
WHERE source_file = 'medications' AND contains(description, '[standard validity issue]')
  AND drug_source_value = code AND drug_exposure_start_date = start_ts::DATE
