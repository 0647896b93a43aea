-- uses: delivered_rows
SELECT table_name, row_id AS key_value, count(*) AS row_count, count(DISTINCT content::VARCHAR) AS distinct_rows
FROM delivered_rows
WHERE row_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
