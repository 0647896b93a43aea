-- uses: delivered_rows
-- The delivered rows after their condition and measurement concepts were made standard.
WITH good AS (SELECT concept_id FROM concept WHERE standard_concept = 'S' AND invalid_reason IS NULL),
named AS (
    SELECT *, split_part(table_name, '_', 2) || '_concept_id' AS field_name, (content ->> field_name)::BIGINT AS own
    FROM delivered_rows
)
SELECT table_name, row_id, CASE
    WHEN table_name IN ('cdm_condition_occurrence', 'cdm_measurement') AND own != 0 AND own NOT IN (FROM good)
    THEN json_merge_patch(content, json_object(field_name, (
        SELECT coalesce(min(concept_id_2), 0) FROM concept_relationship
        WHERE concept_id_1 = own AND relationship_id = 'Maps to' AND invalid_reason IS NULL
          AND concept_id_2 IN (FROM good)
    )))
    ELSE content
END AS content
FROM named
