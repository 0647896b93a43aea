WITH links AS (
    SELECT *, unnest([
        if(valid_start_date > valid_end_date, 'reversed_dates', NULL),
        if(concept_id_1 IN (SELECT concept_id FROM concept), NULL, 'unknown_concept_1'),
        if(concept_id_2 IN (SELECT concept_id FROM concept), NULL, 'unknown_concept_2')
    ]) AS fault
    FROM concept_relationship
)
SELECT 'concept_relationship' AS table_name, fault, concept_id_1 AS concept_id, concept_id_2 AS other_concept_id,
       relationship_id
FROM links WHERE fault IS NOT NULL
UNION ALL SELECT 'concept', 'missing_name', concept_id, NULL, NULL FROM concept WHERE concept_name IS NULL
UNION ALL
SELECT 'concept', 'reversed_dates', concept_id, NULL, NULL FROM concept WHERE valid_start_date > valid_end_date
