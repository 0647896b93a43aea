-- uses: lifetime_rows as model_rows, rule_results
SELECT rule_id, check_name, violations, denominator, share, status FROM rule_results
