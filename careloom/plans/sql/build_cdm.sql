-- uses: built_rows, built_tables
SELECT name AS table_name, count(content) AS row_count, count(DISTINCT content ->> 'person_id') AS person_count
FROM built_tables LEFT JOIN built_rows ON table_name = 'cdm_' || name
GROUP BY name
