-- The summary as five rows of text.
WITH cells AS (
    SELECT joint_type, [
        printf('%d (%.1f%%)', n_count, round_even(100 * n_count / sum(n_count) OVER () * 10, 0) / 10),
        printf('%.1f (±%.1f)', age_mean, age_std),
        printf('%.1f [%.1f–%.1f]', bmi_median, bmi_q25, bmi_q75),
        printf('%.1f (±%.1f)', surg_mean, surg_std),
        printf('%d (%.1f%%)', readmit_count, readmit_pct)
    ] AS texts
    FROM cohort_summary
),
variables (row_no, variable) AS (VALUES
    (1, 'Cohort Distribution, N (%)'),
    (2, 'Age at Procedure (Years), Mean ± SD'),
    (3, 'Body Mass Index (BMI), Median [IQR]'),
    (4, 'Surgical Duration (Minutes), Mean ± SD'),
    (5, '90-Day Readmission Rate, N (%)')
)
SELECT
    row_no::BIGINT AS row_no,
    variable,
    coalesce((SELECT texts FROM cells WHERE joint_type = 'HIP')[row_no], '--') AS hip,
    coalesce((SELECT texts FROM cells WHERE joint_type = 'KNEE')[row_no], '--') AS knee,
    CASE WHEN row_no = 1 THEN (SELECT count(*) FROM cohort_build) || ' (100.0%)' ELSE '--' END
        AS total_cohort
FROM variables
WHERE EXISTS (SELECT * FROM cells)
