-- uses: lifetime_rows as model_rows, cells
SELECT DISTINCT ON (row_no, field_name) table_name, field_name, row_id, lower(check_name[15:]) AS side,
       TRY_CAST(value AS DOUBLE) AS number_value, if(number_value IS NULL, TRY_CAST(value AS DATE), NULL) AS date_value
FROM check_rules JOIN cells USING (table_name, field_name)
WHERE (check_name = 'plausibleValueLow' AND (number_value < bound OR date_value < bound_date))
   OR (check_name = 'plausibleValueHigh' AND (number_value > bound OR date_value > bound_date))
