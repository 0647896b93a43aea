-- uses: delivered_rows as model_rows, cells
-- The values of the main concept columns, with the domain that each column's name calls for.
SELECT table_name, field_name, row_id, value::BIGINT AS concept_id,
       if(field_name LIKE '%type%', 'Type Concept', upper(field_name[1]) || split_part(field_name, '_', 1)[2:])
           AS expected_domain
FROM cells
WHERE field_name SIMILAR TO '(gender|race|ethnicity|visit|condition|measurement|unit)(_type)?_concept_id'
