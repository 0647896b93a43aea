-- uses: build_drug_exposure, drug_ingredients
SELECT person_id AS subject, ingredient AS concept, drug_exposure_start_date AS first_day,
       greatest(first_day, drug_exposure_end_date) AS last_day
FROM build_drug_exposure JOIN drug_ingredients ON drug = drug_concept_id
