-- uses: delivered_rows as model_rows, cells
WITH broken AS (
    SELECT table_name, row_no, rule_id
    FROM check_rules JOIN cells USING (table_name, field_name)
    WHERE blocking
    QUALIFY check_name = if(value IS NULL, 'isRequired',
        if(count(*) OVER (PARTITION BY rule_id, value) > 1, 'isPrimaryKey', NULL))
), counted AS (
    SELECT table_name, count(DISTINCT row_no) AS all_rows, count(*) - count(rule_id) AS clean_rows,
           count(DISTINCT rule_id) AS failed
    FROM (SELECT DISTINCT table_name, row_no FROM cells) LEFT JOIN broken USING (table_name, row_no)
    GROUP BY ALL
)
SELECT 'delivered' AS attempt, table_name, all_rows AS row_count, failed AS failed_rules,
       NOT EXISTS (FROM broken) AS published
FROM counted
UNION ALL SELECT 'cleaned', table_name, clean_rows, 0, true FROM counted
