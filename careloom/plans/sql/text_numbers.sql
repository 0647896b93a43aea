-- Every raw text that is a finite decimal number, with that number.
SELECT text, TRY_CAST(trim(text, ' ') AS DOUBLE) AS number
FROM (
    SELECT value_text AS text FROM observations
    UNION
    SELECT unnest([lat, lon, healthcare_expenses, healthcare_coverage, income]) FROM patients
)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
