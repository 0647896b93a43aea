-- uses: condition_spans_by_load as spans, merged_eras
SELECT subject.patient, concept AS condition_concept_id, era_start AS era_start_date, era_end AS era_end_date,
       members AS occurrence_count,
       CASE WHEN count(*) = 3 THEN 1 WHEN bool_or(subject.load = 2) THEN 2 ELSE 3 END AS since_load
FROM merged_eras
GROUP BY ALL
HAVING max(subject.load) = 3
