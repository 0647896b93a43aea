-- uses: stage_payer_transitions
-- A span begins on each start that no earlier enrolment of the patient reaches or touches.
WITH covered AS (
    SELECT patient_id, payer_id, start_date, greatest(start_date, end_date) AS end_date
    FROM stage_payer_transitions WHERE start_date IS NOT NULL
), beginnings AS (
    SELECT DISTINCT patient_id, start_date AS span_start
    FROM covered AS own
    WHERE NOT EXISTS (
        FROM covered WHERE patient_id = own.patient_id AND start_date < own.start_date
            AND end_date + 1 >= own.start_date
    )
)
SELECT covered.patient_id AS patient, span_start, max(end_date) AS span_end, count(*) AS enrolment_count,
       count(DISTINCT payer_id) AS payer_count,
       span_start - 1 - lag(max(end_date)) OVER (PARTITION BY covered.patient_id ORDER BY span_start)
           AS days_uncovered_before
FROM covered ASOF JOIN beginnings ON covered.patient_id = beginnings.patient_id AND start_date >= span_start
GROUP BY covered.patient_id, span_start
