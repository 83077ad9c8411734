-- One row per operated patient.
SELECT
    patient_id,
    count(DISTINCT procedure_id) AS procedure_count,
    min(procedure_date) AS first_date,
    max(procedure_date) AS last_date,
    EXISTS (SELECT * FROM raw_patients WHERE pt_ref_id = patient_id) AS has_baseline
FROM standardize_procedures
WHERE patient_id IS NOT NULL
GROUP BY patient_id
