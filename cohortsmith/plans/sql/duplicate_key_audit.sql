-- The repeated keys of each source. Values are wrapped in lists so that null counts as one.
SELECT
    'raw_procedures' AS source_table,
    raw_proc_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT row(raw_pt_id, hosp_code, surg_dt, joint_cd, surg_time_min)) AS version_count,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [raw_pt_id]) > 1 THEN 'raw_pt_id' END,
        CASE WHEN count(DISTINCT [hosp_code]) > 1 THEN 'hosp_code' END,
        CASE WHEN count(DISTINCT [surg_dt]) > 1 THEN 'surg_dt' END,
        CASE WHEN count(DISTINCT [joint_cd]) > 1 THEN 'joint_cd' END,
        CASE WHEN count(DISTINCT [surg_time_min]) > 1 THEN 'surg_time_min' END
    ) AS differing_columns
FROM raw_procedures
GROUP BY raw_proc_id
HAVING count(raw_proc_id) > 1
UNION ALL
SELECT
    'raw_patients' AS source_table,
    pt_ref_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT row(dob, ht_in, wt_lbs)) AS version_count,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [dob]) > 1 THEN 'dob' END,
        CASE WHEN count(DISTINCT [ht_in]) > 1 THEN 'ht_in' END,
        CASE WHEN count(DISTINCT [wt_lbs]) > 1 THEN 'wt_lbs' END
    ) AS differing_columns
FROM raw_patients
GROUP BY pt_ref_id
HAVING count(pt_ref_id) > 1
UNION ALL
SELECT
    'raw_readmissions' AS source_table,
    case_ref_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT row(re_dt, diag_cd)) AS version_count,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [re_dt]) > 1 THEN 're_dt' END,
        CASE WHEN count(DISTINCT [diag_cd]) > 1 THEN 'diag_cd' END
    ) AS differing_columns
FROM raw_readmissions
GROUP BY case_ref_id
HAVING count(case_ref_id) > 1
