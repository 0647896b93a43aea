-- uses: lifetime_rows as model_rows, cells
SELECT own.table_name, own.field_name, own.row_id, origin.value AS source_value
FROM cells AS own
JOIN cells AS origin
    ON origin.row_no = own.row_no
   AND origin.field_name = regexp_replace(own.field_name, '(_source)?_concept_id$', '_source_value')
WHERE own.field_name LIKE '%concept_id' AND own.value = '0'
