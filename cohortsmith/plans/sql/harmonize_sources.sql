-- The latest procedures with all their baseline and readmission records.
SELECT *
FROM latest_procedure_per_patient
LEFT JOIN named_patients USING (patient_id)
LEFT JOIN named_readmissions USING (procedure_id)
