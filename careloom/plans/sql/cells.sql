-- Every cell of `model_rows`, which the using statement provides, with the facts of its row that checks need.
SELECT table_name, row_no, row_id, (content ->> 'person_id')::BIGINT AS person_id,
       (content ->> 'visit_occurrence_id')::BIGINT AS visit_id, (content ->> 'unit_concept_id')::BIGINT AS unit,
       (content ->> 'value_as_number')::DOUBLE AS amount, unnest(json_keys(content)) AS field_name,
       unnest(content ->> '$.*') AS value
FROM (SELECT *, row_number() OVER (ORDER BY table_name, content::VARCHAR) AS row_no FROM model_rows)
