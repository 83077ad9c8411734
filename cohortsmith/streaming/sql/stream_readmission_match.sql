-- The distinct pairs of an operation and a return within 90 days.
SELECT DISTINCT
    procedure_id,
    patient_id,
    procedure_date,
    readmission_date,
    readmit_icd10,
    readmission_date - procedure_date AS days_after
FROM standardize_procedures
JOIN dated_readmissions ON case_ref_id = procedure_id
WHERE days_after BETWEEN 0 AND 90
