-- Procedures and readmissions, matched or not.
SELECT operation.*, back.procedure_id AS procedure_id_right, readmission_date, readmit_icd10
FROM named_procedures AS operation
FULL JOIN named_readmissions AS back ON operation.procedure_id = back.procedure_id
