-- uses: stage_encounters, encounter_visit_links, build_provider
SELECT encounter_id, visit_occurrence_id, provider_id
FROM stage_encounters
LEFT JOIN encounter_visit_links USING (encounter_id)
LEFT JOIN build_provider USING (provider_source_value)
