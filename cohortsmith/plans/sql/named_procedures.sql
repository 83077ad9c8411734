-- The stored procedures under their standard names, with only finite numbers.
SELECT
    raw_proc_id AS procedure_id,
    raw_pt_id AS patient_id,
    hosp_code AS hospital_id,
    surg_dt AS procedure_date,
    joint_cd AS joint_type_raw,
    CASE WHEN isfinite(surg_time_min) THEN surg_time_min END AS surgical_duration_min
FROM raw_procedures
