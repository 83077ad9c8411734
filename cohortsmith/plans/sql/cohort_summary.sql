-- The clean cohort by joint type, to one decimal.
SELECT
    joint_type,
    count(*) AS n_count,
    round_even(avg(age_at_procedure) * 10, 0) / 10 AS age_mean,
    round_even(stddev_samp(age_at_procedure) * 10, 0) / 10 AS age_std,
    round_even(median(bmi) * 10, 0) / 10 AS bmi_median,
    list(bmi ORDER BY bmi)[1 + floor((count(bmi) - 1) * 0.25 + 0.5)::BIGINT] AS bmi_q25,
    list(bmi ORDER BY bmi)[1 + floor((count(bmi) - 1) * 0.75 + 0.5)::BIGINT] AS bmi_q75,
    round_even(avg(surgical_duration_min) * 10, 0) / 10 AS surg_mean,
    round_even(stddev_samp(surgical_duration_min) * 10, 0) / 10 AS surg_std,
    sum(readmit_90day)::BIGINT AS readmit_count,
    round_even(100 * readmit_count / n_count * 10, 0) / 10 AS readmit_pct
FROM cohort_build
GROUP BY joint_type
ORDER BY joint_type
