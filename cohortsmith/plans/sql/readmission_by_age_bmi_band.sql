-- Readmission rates by joint type, age decade and BMI band.
SELECT
    joint_type,
    (10 * floor(age_at_procedure / 10))::BIGINT AS age_from,
    (5 * floor(bmi / 5))::BIGINT AS bmi_from,
    count(*) AS patients,
    sum(readmit_90day)::BIGINT AS readmit_count,
    100 * avg(readmit_90day) AS readmit_pct
FROM patient_level_cohort
GROUP BY ALL
