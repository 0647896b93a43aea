-- uses: lifetime_rows as model_rows, lifetime_verdicts
SELECT rule_id, check_name, coalesce(found, 0) AS violations, coalesce(looked_at, 0) AS denominator,
       found / looked_at AS share,
       CASE WHEN share IS NULL THEN 'not_applicable' WHEN share > threshold THEN 'fail' ELSE 'pass' END AS status
FROM lifetime_rules
LEFT JOIN (
    SELECT rule_id, count(*) FILTER (violated) AS found, count(*) AS looked_at FROM lifetime_verdicts GROUP BY ALL
) USING (rule_id)
