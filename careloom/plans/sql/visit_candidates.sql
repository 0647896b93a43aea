-- uses: stage_encounters, visit_rollup, visit_settings
SELECT e.encounter_id, v.visit_occurrence_id, v.encounter_class AS visit_type, if(v.setting = 9201, 1, 2) AS priority,
       row_number() OVER (
           PARTITION BY e.encounter_id ORDER BY priority, visit_start_date, visit_end_date, visit_occurrence_id
       ) AS visit_rank
FROM (FROM stage_encounters JOIN visit_settings USING (encounter_class)) AS e
JOIN (FROM visit_rollup JOIN visit_settings USING (encounter_class)) AS v USING (patient_id)
WHERE start_date BETWEEN visit_start_date AND visit_end_date
  AND v.setting IN (9201, e.setting)
  AND (e.setting != 9203 OR (start_date = visit_start_date) = (v.setting = 9203))
