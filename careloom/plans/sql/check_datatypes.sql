-- uses: text_numbers, text_dates
WITH texts AS (
    SELECT 'patients' AS table_name, field_name, bad_value,
           if(field_name LIKE '%date', 'date', 'number') AS declared_type
    FROM patients
    UNPIVOT (
        bad_value FOR field_name IN (birthdate, deathdate, lat, lon, healthcare_expenses, healthcare_coverage, income)
    )
    UNION ALL
    SELECT 'observations', 'value_text', value_text, 'number' FROM observations
    WHERE lower(trim(value_type, ' ')) = 'numeric'
    UNION ALL SELECT 'cdm_measurement', 'provider_id', provider_id, 'integer' FROM cdm_measurement
)
SELECT *, count(*) AS row_count
FROM texts
WHERE bad_value IS NOT NULL AND NOT CASE declared_type
    WHEN 'date' THEN bad_value IN (SELECT text FROM text_dates)
    WHEN 'number' THEN bad_value IN (SELECT text FROM text_numbers)
    ELSE regexp_full_match(bad_value, ' *[+-]?\d+ *')
END
GROUP BY ALL
