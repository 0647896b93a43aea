-- Each of `cells` that a death or date-order rule tests, with the limit that it is held against.
WITH dates AS (
    SELECT *, TRY_CAST(value AS TIMESTAMP) AS moment FROM cells WHERE regexp_matches(field_name, '_date(time)?$')
), compared AS (
    SELECT * REPLACE (
        if(check_name = 'plausibleTemporalAfter', coalesce(other_table, table_name), 'cdm_death') AS other_table,
        if(check_name = 'plausibleTemporalAfter', other_field, 'death_date') AS other_field
    ), check_name = 'plausibleTemporalAfter' AS is_floor
    FROM lifetime_rules WHERE check_name IN ('plausibleBeforeDeath', 'plausibleDuringLife', 'plausibleTemporalAfter')
), of_person AS (
    SELECT table_name AS other_table, field_name AS other_field, person_id, min(moment) AS first, max(moment) AS last
    FROM dates GROUP BY ALL
)
SELECT rule_id, check_name, table_name, field_name, row_id, person_id, moment AS date_value,
       CASE WHEN NOT is_floor THEN first WHEN other_table = table_name THEN beside ELSE last END AS limit_value,
       if(is_floor, moment < limit_value, moment::DATE > limit_value::DATE + 60) AS violated
FROM compared
SEMI JOIN of_person AS delivered USING (other_table, other_field)
JOIN dates USING (table_name, field_name)
LEFT JOIN of_person USING (other_table, other_field, person_id)
LEFT JOIN (SELECT row_no, field_name AS other_field, moment AS beside FROM dates) USING (row_no, other_field)
