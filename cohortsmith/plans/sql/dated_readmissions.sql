-- The readmissions that have a readable date.
SELECT case_ref_id, day AS readmission_date, diag_cd AS readmit_icd10
FROM raw_readmissions
JOIN readable_dates ON date_text = re_dt
