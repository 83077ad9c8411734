-- Each clean row with the quartiles of its box, and its side if it is a flier.
SELECT
    joint_type,
    CASE readmit_90day WHEN 0 THEN 'No Readmission' ELSE '90-Day Readmit' END AS readmit_label,
    procedure_id,
    bmi,
    quantile_cont(bmi, 0.25) OVER box AS q1,
    quantile_cont(bmi, 0.75) OVER box AS q3,
    CASE WHEN bmi < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
         WHEN bmi > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM cohort_build
WINDOW box AS (PARTITION BY joint_type, readmit_90day)
