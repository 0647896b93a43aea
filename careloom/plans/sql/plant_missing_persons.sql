-- uses: person_ids, build_procedure_occurrence, build_condition_occurrence, build_condition_era
WITH ranked AS (
    SELECT 'convention_procedure_person_completeness' AS issue_code, person_id,
           dense_rank() OVER (ORDER BY person_id) <= 8 AS deleted, (SELECT count(*) FROM person_ids) AS expected
    FROM build_procedure_occurrence
    UNION ALL
    SELECT 'convention_condition_era_completeness', person_id, dense_rank() OVER (ORDER BY person_id) = 1,
           (SELECT count(DISTINCT person_id) FROM build_condition_occurrence WHERE condition_concept_id != 0)
    FROM build_condition_era
)
SELECT issue_code, stage, count(*) AS row_count, max(expected) - count(DISTINCT person_id) AS violations
FROM (SELECT *, unnest(['original', 'planted', 'repaired']) AS stage FROM ranked)
WHERE NOT (deleted AND stage = 'planted')
GROUP BY ALL
