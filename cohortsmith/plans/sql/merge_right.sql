-- Each baseline record with each of its patient's procedures, or with none.
SELECT operation.* EXCLUDE (patient_id), baseline.*
FROM named_procedures AS operation
RIGHT JOIN named_patients AS baseline ON operation.patient_id = baseline.patient_id
