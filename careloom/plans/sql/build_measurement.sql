-- uses: mapped_events
WITH units AS (
    SELECT source_code AS unit_source_value, target_concept_id AS unit
    FROM standard_code_map
    WHERE [source_vocabulary_id, target_vocabulary_id, target_domain_id] = ['UCUM', 'UCUM', 'UNIT']
), answers AS (
    SELECT source_code AS value_source_value, target_concept_id AS answer
    FROM standard_code_map WHERE target_domain_id = 'MEAS VALUE'
)
SELECT row_number() OVER (
    ORDER BY person_id, measurement_datetime, measurement_source_value, measurement_concept_id,
             measurement_source_concept_id, provider_id, unit_concept_id, unit_source_value, value_as_concept_id,
             value_as_number, value_source_value, visit_detail_id
) AS measurement_id, *
FROM (
    SELECT person_id, concept AS measurement_concept_id, start_ts::DATE AS measurement_date,
           start_ts AS measurement_datetime, 32827::BIGINT AS measurement_type_concept_id,
           numeric_value AS value_as_number,
           coalesce(answer, 0) AS value_as_concept_id, coalesce(unit, 0) AS unit_concept_id,
           visit_occurrence_id, visit_detail_id, provider_id, source_code AS measurement_source_value,
           source_concept AS measurement_source_concept_id, unit_source_value, value_source_value
    FROM mapped_events LEFT JOIN units USING (unit_source_value) LEFT JOIN answers USING (value_source_value)
    WHERE target_domain_id = 'MEASUREMENT'
)
