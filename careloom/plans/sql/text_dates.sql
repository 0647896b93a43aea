-- Every raw text that is a real date written yyyy-MM-dd, with that date.
SELECT DISTINCT text, TRY_CAST(trim(text, ' ') AS DATE) AS parsed
FROM (SELECT unnest([birthdate, deathdate]) AS text FROM patients)
WHERE regexp_full_match(text, ' *\d{4}-\d\d-\d\d *') AND year(parsed) > 0
