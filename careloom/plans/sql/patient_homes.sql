-- uses: stage_patients
SELECT * REPLACE (coalesce(city, 'Unknown') AS city, coalesce(state_name, 'Unknown') AS state_name),
       street_address AS address_1
FROM stage_patients
