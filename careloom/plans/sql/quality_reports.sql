-- uses: delivered_rows as model_rows, rule_results
WITH runs AS (SELECT unnest(['fatal', 'convention', 'characterization']) AS run),
reports AS (SELECT run, unnest([run, 'combined']) AS report FROM runs),
lines AS (SELECT *, unnest(['conformance', 'completeness', 'plausibility', 'all']) AS heading FROM reports)
SELECT report, heading AS category, count(status) AS total, count(*) FILTER (status = 'pass') AS passed,
       count(*) FILTER (status = 'fail') AS failed, count(*) FILTER (status = 'not_applicable') AS not_applicable,
       100 * failed / nullif(total, 0) AS percent_failed
FROM lines
LEFT JOIN rule_results
    ON heading IN (category, 'all')
        AND (severity = run OR check_name IN ('cdmTable', 'cdmField', 'measureValueCompleteness'))
GROUP BY report, heading
