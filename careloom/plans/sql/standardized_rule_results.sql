-- uses: standardized_rows as model_rows, rule_results
FROM rule_results
