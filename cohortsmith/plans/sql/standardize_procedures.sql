-- Standard names, joint labels and real dates.
SELECT
    raw_proc_id AS procedure_id,
    raw_pt_id AS patient_id,
    hosp_code AS hospital_id,
    day AS procedure_date,
    CASE WHEN isfinite(surg_time_min) THEN surg_time_min END AS surgical_duration_min,
    CASE joint_cd WHEN 10 THEN 'HIP' WHEN 20 THEN 'KNEE' ELSE joint_cd::VARCHAR END AS joint_type
FROM raw_procedures
LEFT JOIN readable_dates ON date_text = surg_dt
