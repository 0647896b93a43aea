-- uses: dated_contacts as contacts, merged_visits
SELECT encounter_id, patient_id AS patient, encounter_class, visit_start_date, visit_end_date, encounter_count
FROM merged_visits
