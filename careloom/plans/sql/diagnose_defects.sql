-- uses: defect_violations
SELECT DISTINCT issue_code, row_id, patient_id AS person_source_value, row_identifier IS NOT NULL AS planted,
       concept_id,
       concept_name, raw_encounter
FROM defect_violations
JOIN person_ids USING (person_id)
LEFT JOIN planted_rows USING (issue_code, row_id)
LEFT JOIN concept USING (concept_id)
WHERE in_place AND (planted OR issue_code NOT LIKE 'convention%')
