-- uses: built_rows as model_rows, cells, built_tables
WITH events AS (
    SELECT name FROM built_tables
    WHERE name SIMILAR TO '(condition|procedure)_occurrence|.*_exposure|measurement|observation'
), tests(name, column_name, test, parent) AS (
    SELECT name, if(name = 'death', 'person_id', name || '_id'), unnest(['not_null', 'unique']), NULL
    FROM built_tables WHERE name NOT IN ('cdm_source', 'episode_event', 'fact_relationship')
    UNION ALL
    SELECT name, 'person_id', unnest(['not_null', 'relationships']), 'person'
    FROM built_tables WHERE name IN (FROM events) OR name SIMILAR TO 'visit_.*|.*_period|(condition|drug)_era'
    UNION ALL
    SELECT name, parent || '_id', 'relationships', parent
    FROM (SELECT name, unnest(['visit_occurrence', 'visit_detail', 'provider']) AS parent FROM events)
    UNION ALL
    VALUES ('death', 'death_date', 'not_null', NULL),
           ('visit_detail', 'visit_occurrence_id', 'relationships', 'visit_occurrence'),
           ('provider', 'care_site_id', 'relationships', 'care_site'),
           ('cost', 'cost_event_id', 'relationships', 'visit_occurrence')
), counted AS (
    SELECT table_name[5:] AS name, field_name AS column_name, value, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT name AS table_name, column_name, test,
       coalesce(CASE test
           WHEN 'not_null' THEN sum(copies) FILTER (value IS NULL)
           WHEN 'unique' THEN count(value) FILTER (copies > 1)
           ELSE sum(copies) FILTER (value IS NOT NULL AND known IS NULL)
       END, 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM tests
LEFT JOIN counted USING (name, column_name)
LEFT JOIN (SELECT name AS parent, value, true AS known FROM counted WHERE column_name = name || '_id')
    USING (parent, value)
GROUP BY name, column_name, test
