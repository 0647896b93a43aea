SELECT rank() OVER (ORDER BY id) AS care_site_id, full_name AS care_site_name, id AS care_site_source_value,
       0::BIGINT AS place_of_service_concept_id, trim(city, ' ') AS city, upper(trim(state_name, ' ')) AS state_name,
       zip
FROM registries
WHERE source_file = 'organizations'
