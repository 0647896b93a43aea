-- uses: delivered_rows as model_rows, cells
SELECT own.table_name, own.field_name, own.row_id, own.person_id, TRY_CAST(own.value AS TIMESTAMP) AS start_value,
       TRY_CAST(other.value AS TIMESTAMP) AS end_value
FROM cells AS own
JOIN cells AS other ON other.row_no = own.row_no AND other.field_name = replace(own.field_name, 'start', 'end')
WHERE start_value > end_value
