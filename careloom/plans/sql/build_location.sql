-- uses: patient_homes
SELECT row_number() OVER (
           ORDER BY state_name, city, coalesce(zip, ''), coalesce(address_1, ''),
                    zip, address_1, county, latitude, longitude
       ) AS location_id,
       address_1, city, state_name,
       (SELECT min(upper(trim(id, ' '))) FROM registries
        WHERE source_file = 'states' AND upper(trim(full_name, ' ')) = home.state_name) AS state,
       zip, county, latitude, longitude, zip AS location_source_value, 4330442::BIGINT AS country_concept_id,
       'US' AS country_source_value
FROM (SELECT DISTINCT address_1, city, state_name, zip, county, latitude, longitude FROM patient_homes) AS home
