-- The unrounded figures of the clean cohort.
SELECT
    joint_type,
    count(*) AS n_count,
    avg(age_at_procedure) AS age_mean,
    stddev_samp(age_at_procedure) AS age_std,
    avg(surgical_duration_min) AS surg_mean,
    stddev_samp(surgical_duration_min) AS surg_std,
    sum(readmit_90day)::BIGINT AS readmit_count,
    100 * avg(readmit_90day) AS readmit_pct
FROM cohort_build
GROUP BY joint_type
