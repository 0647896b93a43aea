-- uses: visit_candidates
SELECT * EXCLUDE (visit_rank), count(*) OVER (PARTITION BY encounter_id) AS candidate_count
FROM visit_candidates
QUALIFY visit_rank = 1
