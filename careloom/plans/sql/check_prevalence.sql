SELECT * EXCLUDE (bound), concept_rows / nullif(total_rows, 0) AS share, bound,
       coalesce(if(check_name = 'prevalenceLow', share < bound, share > bound), false) AS violated
FROM (
    SELECT rule_id, check_name, concept_id, bound,
           (SELECT count(*) FROM cdm_condition_occurrence WHERE condition_concept_id = concept_id) AS concept_rows,
           (SELECT count(*) FROM cdm_condition_occurrence) AS total_rows
    FROM check_rules
    WHERE check_name LIKE 'prevalence%' AND table_name = 'cdm_condition_occurrence'
        AND field_name = 'condition_concept_id'
      AND concept_id IS NOT NULL AND bound IS NOT NULL
)
