-- uses: delivered_rows as model_rows, rule_results
SELECT rule_id, check_name, severity, table_name, field_name, violations, share, status, description
FROM rule_results
WHERE violations > 0 AND check_name IN (
    'isRequired', 'measurePeriodOverlap', 'fkDomain', 'isStandardValidConcept', 'withinVisitDates',
    'plausibleStartBeforeEnd'
)
