-- uses: cells, lifetime_dates
-- Every row or person that a lifetime rule looks at in `model_rows`, which the using statement provides.
WITH periods AS (
    SELECT rule_id, own.row_no, own.person_id, TRY_CAST(own.value AS TIMESTAMP) AS begins,
           TRY_CAST(other.value AS TIMESTAMP) AS ends
    FROM lifetime_rules
    JOIN cells AS own USING (table_name, field_name)
    JOIN cells AS other ON other.row_no = own.row_no AND other.field_name = other_field
    WHERE check_name = 'measurePeriodOverlap'
)
SELECT rule_id, row_id, person_id, date_value::VARCHAR AS value, violated FROM lifetime_dates
UNION ALL
SELECT rule_id, NULL, person_id, NULL, bool_or(a.row_no != b.row_no AND a.begins <= b.ends AND b.begins <= a.ends)
FROM periods AS a JOIN periods AS b USING (rule_id, person_id) GROUP BY rule_id, person_id
UNION ALL
SELECT rule_id, NULL, person_id, NULL, NOT list_contains(listed, person_id::VARCHAR)
FROM (
    SELECT rule_id, list(DISTINCT value) AS listed FROM lifetime_rules JOIN cells USING (table_name, field_name)
    WHERE check_name = 'measureConditionEraCompleteness' GROUP BY ALL
), (SELECT DISTINCT person_id FROM cdm_condition_occurrence WHERE condition_concept_id != 0 AND person_id NOTNULL)
