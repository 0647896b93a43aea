-- uses: build_care_site
SELECT rank() OVER (ORDER BY id) AS provider_id, full_name AS provider_name, id AS provider_source_value, care_site_id,
       coalesce(MAP {'M': 8507, 'F': 8532}[upper(trim(gender, ' '))], 0)::BIGINT AS gender_concept_id,
       upper(trim(gender, ' ')) AS gender_source_value, gender_concept_id AS gender_source_concept_id,
       38004446::BIGINT AS specialty_concept_id, speciality AS specialty_source_value,
       specialty_concept_id AS specialty_source_concept_id
FROM registries LEFT JOIN build_care_site ON care_site_source_value = organization
WHERE source_file = 'providers'
