WITH sorted AS (
    SELECT measurement_concept_id, unit_concept_id, count(*) AS value_count,
           list(value_as_number ORDER BY value_as_number) AS numbers
    FROM cdm_measurement
    WHERE measurement_concept_id != 0 AND unit_concept_id != 0 AND isfinite(value_as_number)
    GROUP BY ALL
    HAVING value_count >= 30
), fenced AS (
    SELECT *, numbers[ceil(value_count / 4)::INT] AS q1, numbers[ceil(3 * value_count / 4)::INT] AS q3,
           q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM sorted
)
SELECT * EXCLUDE (numbers), len([n FOR n IN numbers IF n < low]) AS below,
       len([n FOR n IN numbers IF n > high]) AS above
FROM fenced
