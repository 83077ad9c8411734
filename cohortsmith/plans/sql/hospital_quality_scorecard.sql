-- The doubtful rows of each hospital.
SELECT
    hospital_id,
    count(*) AS row_count,
    count(*) FILTER (len(failures) > 0) AS quarantined_rows,
    100 * quarantined_rows / row_count AS quarantined_pct,
    count(*) FILTER (pt_ref_id IS NULL) AS no_baseline_rows,
    count(*) FILTER (coalesce(surgical_duration_min, 999) = 999) AS missing_duration_rows,
    count(*) FILTER (surgical_duration_min_outlier_iqr) AS outlier_rows
FROM judged_rows
LEFT JOIN (SELECT DISTINCT pt_ref_id FROM raw_patients) ON pt_ref_id = patient_id
GROUP BY hospital_id
