-- uses: hierarchy_paths
WITH covered AS (
    SELECT *, concept_id AS condition_concept_id FROM check_rules WHERE check_name LIKE 'plausibleGender%'
    UNION ALL
    SELECT check_rules.*, below FROM check_rules JOIN hierarchy_paths ON above = concept_id
    WHERE check_name = 'plausibleGenderUseDescendants'
)
SELECT rule_id, condition_occurrence_id, person_id, condition_concept_id, covered.gender_concept_id AS expected_gender,
       cdm_person.gender_concept_id AS actual_gender
FROM covered JOIN cdm_condition_occurrence USING (condition_concept_id) JOIN cdm_person USING (person_id)
WHERE table_name = 'cdm_condition_occurrence' AND field_name = 'condition_concept_id'
    AND actual_gender != expected_gender
