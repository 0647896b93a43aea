-- uses: visit_settings
-- The visits of `contacts`: staged encounters that the using statement divides into separate `build`s.
WITH closed AS (
    SELECT build, patient_id, encounter_id, encounter_class, start_date, coalesce(end_date, start_date) AS last_day
    FROM contacts SEMI JOIN visit_settings USING (encounter_class)
), ordered AS (
    SELECT *, lag(last_day) OVER in_turn AS previous_day, row_number() OVER in_turn AS turn
    FROM closed
    WINDOW in_turn AS (PARTITION BY build, patient_id, encounter_class ORDER BY start_date, last_day, encounter_id)
), grouped AS (
    SELECT *, max(turn) FILTER (previous_day IS NULL OR start_date - previous_day > 1)
              OVER (PARTITION BY build, patient_id, encounter_class ORDER BY turn) AS opener
    FROM ordered
)
SELECT build, patient_id, min(encounter_id) AS encounter_id, encounter_class, min(start_date) AS visit_start_date,
       max(last_day) AS visit_end_date, count(*) AS encounter_count
FROM grouped
GROUP BY build, patient_id, encounter_class, if(encounter_class = 'inpatient', opener, epoch(start_date))
