-- uses: cells, hierarchy_paths
-- Every row, value or person that a stored rule looks at in `model_rows`, which the using statement provides.
WITH known AS (
    SELECT DISTINCT table_name, field_name, value FROM cells
    UNION ALL SELECT 'concept', 'concept_id', concept_id::VARCHAR FROM concept
), persons AS (
    SELECT (content ->> 'person_id')::BIGINT AS id, (content ->> 'birth_datetime')::TIMESTAMP AS born,
           (content ->> 'gender_concept_id')::BIGINT AS gender
    FROM model_rows WHERE table_name = 'cdm_person'
), visits AS (
    SELECT (content ->> 'visit_occurrence_id')::BIGINT AS id, (content ->> 'visit_start_date')::DATE AS first_day,
           (content ->> 'visit_end_date')::DATE AS last_day
    FROM model_rows WHERE table_name = 'cdm_visit_occurrence'
), tested AS (
    SELECT r.*, own.* EXCLUDE (table_name, field_name), other.value AS other_value,
           other.row_no IS NOT NULL AS has_other,
           TRY_CAST(own.value AS TIMESTAMP) AS moment, TRY_CAST(other.value AS TIMESTAMP) AS other_moment,
           if(r.field_name LIKE '%date', epoch(moment), TRY_CAST(own.value AS DOUBLE)) AS size,
           if(r.field_name LIKE '%date', epoch(bound_date), bound) AS size_bound
    FROM check_rules AS r
    JOIN cells AS own USING (table_name, field_name)
    LEFT JOIN cells AS other ON other.row_no = own.row_no AND other.field_name = other_field
    WHERE check_level != 'CONCEPT'
), covered AS (
    SELECT *, concept_id::VARCHAR AS value FROM check_rules WHERE check_level = 'CONCEPT'
    UNION ALL
    SELECT check_rules.*, below::VARCHAR FROM check_rules JOIN hierarchy_paths ON above = concept_id
    WHERE check_name = 'plausibleGenderUseDescendants'
), scoped AS (
    FROM covered JOIN cells USING (table_name, field_name, value)
), verdicts(rule_id, row_id, person_id, value, violated) AS (
    SELECT rule_id, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR, NOT EXISTS (
        FROM known WHERE table_name = r.table_name AND (r.check_name = 'cdmTable' OR field_name = r.field_name)
    )
    FROM check_rules AS r WHERE check_name IN ('cdmTable', 'cdmField')
    UNION ALL
    SELECT rule_id, row_id, person_id, value, value IS NULL
    FROM tested WHERE check_name IN ('isRequired', 'measureValueCompleteness')
    UNION ALL
    SELECT rule_id, row_id, person_id, value, NOT regexp_full_match(value, ' *[+-]?\d+ *')
    FROM tested WHERE check_name = 'cdmDatatype'
    UNION ALL
    SELECT rule_id, NULL, NULL, value, count(*) > 1 FROM tested WHERE check_name = 'isPrimaryKey' AND value IS NOT NULL
    GROUP BY rule_id, value
    UNION ALL
    SELECT rule_id, row_id, person_id, value, value IS NOT NULL AND NOT EXISTS (
        FROM known WHERE table_name = t.other_table AND field_name = t.other_field AND value = t.value
    )
    FROM tested AS t
    WHERE check_name = 'isForeignKey'
        AND EXISTS (FROM known WHERE table_name = t.other_table AND field_name = t.other_field)
    UNION ALL
    SELECT rule_id, NULL, person_id, NULL,
           bool_or(a.row_no != b.row_no AND a.moment <= b.other_moment AND b.moment <= a.other_moment)
    FROM (FROM tested WHERE check_name = 'measurePeriodOverlap' AND has_other) AS a
    JOIN tested AS b USING (rule_id, person_id)
    GROUP BY rule_id, person_id
    UNION ALL
    SELECT rule_id, row_id, person_id, value, CASE check_name
        WHEN 'fkDomain' THEN domain_id != expected
        WHEN 'fkClass' THEN value != '0' AND concept_class_id != expected
        ELSE value != '0' AND (standard_concept IS DISTINCT FROM 'S' OR invalid_reason IS NOT NULL)
    END
    FROM tested LEFT JOIN concept ON value = concept.concept_id::VARCHAR
    WHERE check_name = 'isStandardValidConcept' OR (check_name IN ('fkDomain', 'fkClass') AND expected IS NOT NULL)
    UNION ALL
    SELECT rule_id, row_id, person_id, value, value = '0' FROM tested WHERE check_name LIKE '%ConceptRecordCompleteness'
    UNION ALL
    SELECT rule_id, NULL, NULL, value, bool_or(other_value = '0')
    FROM tested WHERE check_name = 'sourceValueCompleteness' AND has_other AND value IS NOT NULL GROUP BY rule_id, value
    UNION ALL
    SELECT rule_id, NULL, id, NULL, NOT EXISTS (FROM tested WHERE rule_id = r.rule_id AND value = id::VARCHAR)
    FROM (SELECT DISTINCT rule_id, check_name FROM tested) AS r JOIN persons ON check_name = 'measurePersonCompleteness'
    UNION ALL
    SELECT rule_id, row_id, person_id, value, if(check_name = 'plausibleValueLow', size < size_bound, size > size_bound)
    FROM tested WHERE check_name IN ('plausibleValueLow', 'plausibleValueHigh') AND size_bound IS NOT NULL
    UNION ALL
    SELECT rule_id, row_id, person_id, value, moment > other_moment
    FROM tested WHERE check_name = 'plausibleStartBeforeEnd' AND has_other
    UNION ALL
    SELECT rule_id, row_id, person_id, value, EXISTS (FROM persons WHERE id = person_id AND born > moment)
    FROM tested WHERE check_name = 'plausibleAfterBirth'
    UNION ALL
    SELECT rule_id, row_id, person_id, value,
           EXISTS (FROM visits WHERE id = visit_id AND (moment < first_day - 7 OR moment > last_day + 7))
    FROM tested WHERE check_name = 'withinVisitDates'
    UNION ALL
    SELECT rule_id, row_id, person_id, value, EXISTS (FROM persons WHERE id = person_id AND gender != gender_concept_id)
    FROM scoped WHERE check_name LIKE 'plausibleGender%' AND gender_concept_id IS NOT NULL
    UNION ALL
    SELECT rule_id, row_id, person_id, value, NOT list_contains(allowed_units, unit)
    FROM scoped WHERE check_name = 'plausibleUnitConceptIds' AND allowed_units IS NOT NULL
    UNION ALL
    SELECT rule_id, row_id, person_id, value, if(check_name = 'conceptValueLow', amount < bound, amount > bound)
    FROM scoped WHERE check_name LIKE 'conceptValue%' AND unit = unit_concept_id AND bound IS NOT NULL
    UNION ALL
    SELECT rule_id, NULL, person_id, NULL, count(*) > 1
    FROM scoped WHERE check_name = 'repeatedConcept' AND person_id IS NOT NULL GROUP BY rule_id, person_id
    UNION ALL
    SELECT rule_id, NULL, NULL, NULL, if(check_name = 'prevalenceLow', part < bound, part > bound)
    FROM (
        SELECT rule_id, check_name, bound, count(*) FILTER (value = concept_id::VARCHAR) / count(*) AS part
        FROM check_rules JOIN cells USING (table_name, field_name)
        WHERE check_name LIKE 'prevalence%' AND concept_id IS NOT NULL AND bound IS NOT NULL
        GROUP BY ALL
    )
)
FROM verdicts
