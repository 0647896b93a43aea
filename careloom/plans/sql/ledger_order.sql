-- uses: planted_rows
-- The lines of the defect log after all repairs, without their wording.
SELECT 'Issues' AS section, rank() OVER (ORDER BY severity, issue_code, row_identifier) AS line_no,
       severity, issue_code, row_identifier
FROM planted_rows
UNION ALL
SELECT 'Fixes', rank() OVER (ORDER BY severity DESC, issue_code, fixed), severity, issue_code, fixed
FROM (
    SELECT *, if(
        id_column = 'person_id',
        (SELECT 'observation_period_id=' || (count(*) + 1) FROM build_observation_period),
        row_identifier
    ) AS fixed
    FROM planted_rows
)
