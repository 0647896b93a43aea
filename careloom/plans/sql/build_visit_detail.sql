-- uses: build_visit_occurrence
SELECT 1000000 + visit_occurrence_id AS visit_detail_id, visit_occurrence_id, person_id,
       setting::BIGINT AS visit_detail_concept_id, visit_start_date AS visit_detail_start_date,
       visit_start_datetime AS visit_detail_start_datetime, visit_end_date AS visit_detail_end_date,
       visit_end_datetime AS visit_detail_end_datetime, visit_type_concept_id AS visit_detail_type_concept_id,
       provider_id,
       visit_source_value AS visit_detail_source_value, lag(visit_detail_id) OVER history AS preceding_visit_detail_id
FROM build_visit_occurrence
JOIN (SELECT visit_occurrence_id, setting FROM visit_rollup NATURAL JOIN visit_settings) USING (visit_occurrence_id)
WINDOW history AS (PARTITION BY person_id ORDER BY visit_start_datetime, visit_occurrence_id)
