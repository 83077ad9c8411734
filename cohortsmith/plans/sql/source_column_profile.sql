-- What each raw column holds.
WITH declared AS (
    SELECT source_table, unnest(names) AS column_name
    FROM (VALUES
        ('raw_procedures',
         ['raw_proc_id', 'raw_pt_id', 'hosp_code', 'surg_dt', 'joint_cd', 'surg_time_min']),
        ('raw_patients', ['pt_ref_id', 'dob', 'ht_in', 'wt_lbs']),
        ('raw_readmissions', ['case_ref_id', 're_dt', 'diag_cd'])
    ) AS sources (source_table, names)
),
cells (cell_of, words, number) AS (
    SELECT 'raw_proc_id', raw_proc_id, NULL FROM raw_procedures
    UNION ALL SELECT 'raw_pt_id', raw_pt_id, NULL FROM raw_procedures
    UNION ALL SELECT 'hosp_code', hosp_code, NULL FROM raw_procedures
    UNION ALL SELECT 'surg_dt', surg_dt, NULL FROM raw_procedures
    UNION ALL SELECT 'joint_cd', joint_cd::VARCHAR, NULL FROM raw_procedures
    UNION ALL SELECT 'surg_time_min', NULL, surg_time_min FROM raw_procedures
    UNION ALL SELECT 'pt_ref_id', pt_ref_id, NULL FROM raw_patients
    UNION ALL SELECT 'dob', dob, NULL FROM raw_patients
    UNION ALL SELECT 'ht_in', NULL, ht_in FROM raw_patients
    UNION ALL SELECT 'wt_lbs', NULL, wt_lbs FROM raw_patients
    UNION ALL SELECT 'case_ref_id', case_ref_id, NULL FROM raw_readmissions
    UNION ALL SELECT 're_dt', re_dt, NULL FROM raw_readmissions
    UNION ALL SELECT 'diag_cd', diag_cd, NULL FROM raw_readmissions
)
SELECT
    source_table,
    column_name,
    count(cell_of) AS row_count,
    count(cell_of) FILTER (words IS NULL AND number IS NULL) AS null_rows,
    count(DISTINCT words) + count(DISTINCT number) AS distinct_values,
    count(*) FILTER (number = 999) AS sentinel_rows,
    count(number) FILTER (NOT isfinite(number))
        + count(words) FILTER (column_name IN ('surg_dt', 'dob', 're_dt') AND day IS NULL)
        AS unreadable_rows,
    min(number) FILTER (isfinite(number) AND number <> 999) AS min_value,
    max(number) FILTER (isfinite(number) AND number <> 999) AS max_value
FROM declared
LEFT JOIN cells ON cell_of = column_name
LEFT JOIN readable_dates ON date_text = words
GROUP BY source_table, column_name
