SELECT rule_id, lower(check_name[13:]) AS side, measurement_id, measurement_concept_id, unit_concept_id,
       value_as_number, bound
FROM check_rules JOIN cdm_measurement USING (unit_concept_id)
WHERE table_name = 'cdm_measurement' AND field_name = 'measurement_concept_id' AND measurement_concept_id = concept_id
  AND check_name = CASE WHEN value_as_number < bound THEN 'conceptValueLow'
      WHEN value_as_number > bound THEN 'conceptValueHigh' END
