-- The readmissions under their standard names.
SELECT case_ref_id AS procedure_id, re_dt AS readmission_date, diag_cd AS readmit_icd10
FROM raw_readmissions
