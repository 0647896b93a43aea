-- uses: visit_rollup, visit_settings, encounter_context, person_ids, standard_code_map
WITH leads AS (
    SELECT DISTINCT ON (visit_occurrence_id) visit_occurrence_id, start_ts, stop_ts, provider_id, code
    FROM encounters JOIN encounter_context ON encounter_id = id
    ORDER BY start_ts, id
), described AS (
    SELECT visit_occurrence_id, person_id, coalesce(nullif(target_concept_id, 0), setting) AS visit_concept_id,
           visit_start_date, coalesce(start_ts, visit_start_date) AS visit_start_datetime,
           visit_end_date, coalesce(stop_ts, visit_end_date) AS visit_end_datetime,
           32827::BIGINT AS visit_type_concept_id, provider_id, encounter_id AS visit_source_value
    FROM visit_rollup
    JOIN person_ids USING (patient_id)
    JOIN visit_settings USING (encounter_class)
    LEFT JOIN leads USING (visit_occurrence_id)
    LEFT JOIN (FROM standard_code_map WHERE source_vocabulary_id = 'SNOMED') ON source_code = code
)
SELECT *, lag(visit_occurrence_id) OVER history AS preceding_visit_occurrence_id
FROM described
WINDOW history AS (PARTITION BY person_id ORDER BY visit_start_datetime, visit_occurrence_id, visit_concept_id)
