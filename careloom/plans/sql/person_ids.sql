SELECT DISTINCT id AS patient_id, dense_rank() OVER (ORDER BY id) AS person_id FROM patients
