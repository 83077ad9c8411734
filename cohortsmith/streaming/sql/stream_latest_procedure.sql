-- The stream ends with what the batch job gives.
SELECT * FROM latest_procedure_per_patient
