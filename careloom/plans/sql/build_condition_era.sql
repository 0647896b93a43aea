-- uses: condition_spans as spans, merged_eras
SELECT era_id AS condition_era_id, subject AS person_id, concept AS condition_concept_id,
       era_start AS condition_era_start_date, era_end AS condition_era_end_date, members AS condition_occurrence_count
FROM merged_eras
