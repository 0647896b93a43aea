-- uses: text_numbers, text_dates
SELECT id AS patient_id,
       (SELECT parsed FROM text_dates WHERE text = birthdate) AS birth_date,
       (SELECT parsed FROM text_dates WHERE text = deathdate) AS death_date,
       upper(trim(gender, ' ')) AS gender, upper(trim(race, ' ')) AS race,
       upper(trim(ethnicity, ' ')) AS ethnicity, upper(trim(state_name, ' ')) AS state_name,
       trim(city, ' ') AS city, trim(zip, ' ') AS zip, trim(county, ' ') AS county,
       trim(address, ' ') AS street_address,
       (SELECT number FROM text_numbers WHERE text = lat) AS latitude,
       (SELECT number FROM text_numbers WHERE text = lon) AS longitude,
       (SELECT number FROM text_numbers WHERE text = healthcare_expenses) AS healthcare_expenses,
       (SELECT number FROM text_numbers WHERE text = healthcare_coverage) AS healthcare_coverage,
       (SELECT number FROM text_numbers WHERE text = income) AS income
FROM patients
