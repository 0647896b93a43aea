-- uses: lifetime_rows as model_rows, cells
SELECT rule_id, table_name, field_name, row_id, concept.concept_id, concept_name, expected AS expected_class,
       concept_class_id AS actual_class
FROM check_rules JOIN cells USING (table_name, field_name) JOIN concept ON value = concept.concept_id::VARCHAR
WHERE check_name = 'fkClass' AND value != '0' AND actual_class != expected_class
