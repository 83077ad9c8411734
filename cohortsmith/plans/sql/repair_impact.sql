-- The statistics of the cohort as validated and as repaired.
SELECT
    variant,
    joint_type,
    count(*) AS n_count,
    avg(bmi) AS bmi_mean,
    stddev_samp(bmi) AS bmi_std,
    avg(surgical_duration_min) AS surg_mean,
    stddev_samp(surgical_duration_min) AS surg_std,
    100 * avg(readmit_90day) AS readmit_pct
FROM (
    SELECT 'clean' AS variant, * FROM cohort_build
    UNION ALL BY NAME
    SELECT 'repaired' AS variant, * FROM repaired_cohort
)
GROUP BY variant, joint_type
