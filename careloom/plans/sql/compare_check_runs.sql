-- uses: run_convention_checks, standardized_rule_results
SELECT rule_id, check_name, a.violations AS violations_before, b.violations AS violations_after,
       violations_after - violations_before AS delta, a.status AS status_before, b.status AS status_after
FROM run_convention_checks AS a JOIN standardized_rule_results AS b USING (rule_id, check_name)
