-- uses: delivered_rows as model_rows, cells
SELECT table_name, field_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(*) FILTER (value = '0') AS zero_rows, count(*) FILTER (value != '0') / count(*) AS mapped_share,
       mapped_share < 0.8::DOUBLE AS below_threshold
FROM cells
WHERE field_name LIKE '%concept_id'
GROUP BY table_name, field_name
