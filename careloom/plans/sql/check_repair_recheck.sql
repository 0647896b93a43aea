-- uses: defect_violations
SELECT issue_code, severity, count(*) FILTER (before_repair) AS violations_before,
       count(*) FILTER (after_repair) AS violations_after, ids_fixed
FROM defect_violations JOIN (SELECT issue_code, severity, count(*) AS ids_fixed FROM planted_rows GROUP BY ALL)
    USING (issue_code)
GROUP BY ALL
