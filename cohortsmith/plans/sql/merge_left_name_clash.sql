-- Each delivered record beside the stored version.
SELECT
    delivery_id,
    raw_proc_id AS procedure_id,
    raw_pt_id AS patient_id,
    hosp_code AS hospital_id,
    surg_dt AS procedure_date,
    joint_cd AS joint_type_raw,
    CASE WHEN isfinite(surg_time_min) THEN surg_time_min END AS surgical_duration_min,
    kept.patient_id AS patient_id_right,
    kept.hospital_id AS hospital_id_right,
    kept.procedure_date AS procedure_date_right,
    kept.joint_type_raw AS joint_type_raw_right,
    kept.surgical_duration_min AS surgical_duration_min_right
FROM procedure_feed
LEFT JOIN named_procedures AS kept ON kept.procedure_id = raw_proc_id
