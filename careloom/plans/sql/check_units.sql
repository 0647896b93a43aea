SELECT rule_id, measurement_id, person_id, measurement_concept_id, m.unit_concept_id, unit_source_value
FROM check_rules JOIN cdm_measurement AS m ON measurement_concept_id = concept_id
WHERE check_name = 'plausibleUnitConceptIds' AND table_name = 'cdm_measurement'
    AND field_name = 'measurement_concept_id'
  AND NOT list_contains(allowed_units, m.unit_concept_id)
