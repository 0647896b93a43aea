-- uses: ingredient_spans as spans, merged_eras
SELECT era_id AS drug_era_id, subject AS person_id, concept AS drug_concept_id, era_start AS drug_era_start_date,
       era_end AS drug_era_end_date, members AS drug_exposure_count, idle_days AS gap_days
FROM merged_eras
