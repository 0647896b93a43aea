-- uses: patient_homes, build_location, person_ids
SELECT person_id,
       coalesce(MAP {'M': 8507, 'MALE': 8507, 'F': 8532, 'FEMALE': 8532}[gender], 0)::BIGINT AS gender_concept_id,
       year(birth_date)::INT AS year_of_birth, month(birth_date)::INT AS month_of_birth,
       day(birth_date)::INT AS day_of_birth,
       birth_date::TIMESTAMP AS birth_datetime,
       coalesce(MAP {'WHITE': 8527, 'BLACK': 8516, 'ASIAN': 8515, 'NATIVE': 8657}[race], 0)::BIGINT AS race_concept_id,
       coalesce(MAP {'HISPANIC': 38003563, 'NONHISPANIC': 38003564}[ethnicity], 0)::BIGINT AS ethnicity_concept_id,
       location_id, patient_id AS person_source_value, gender AS gender_source_value, race AS race_source_value,
       ethnicity AS ethnicity_source_value
FROM patient_homes AS home
JOIN person_ids USING (patient_id)
JOIN build_location AS place
    ON [home.city, home.state_name, home.zip, home.address_1]
       IS NOT DISTINCT FROM [place.city, place.state_name, place.zip, place.address_1]
