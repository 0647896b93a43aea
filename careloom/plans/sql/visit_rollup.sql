-- uses: all_contacts as contacts, merged_visits
SELECT row_number() OVER (ORDER BY patient_id, visit_start_date, encounter_id) AS visit_occurrence_id,
       * EXCLUDE (build, encounter_count)
FROM merged_visits
