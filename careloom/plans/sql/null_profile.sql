-- uses: delivered_rows as model_rows, cells
SELECT table_name, field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       null_count / row_count AS null_share
FROM cells
GROUP BY table_name, field_name
