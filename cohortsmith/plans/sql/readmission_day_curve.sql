-- The patients readmitted on and by each day after surgery.
WITH first_days AS (
    SELECT joint_type, min(day - procedure_date) FILTER (readmit_90day = 1) AS first_day
    FROM cohort_build
    LEFT JOIN readable_dates ON date_text = readmission_date
    GROUP BY joint_type, patient_id
)
SELECT
    joint_type,
    day_no,
    count(*) AS patients,
    count(*) FILTER (first_day = day_no) AS first_readmissions,
    count(*) FILTER (first_day <= day_no) AS cumulative_readmissions,
    100 * cumulative_readmissions / patients AS cumulative_pct
FROM (SELECT *, unnest(range(91)) AS day_no FROM first_days)
GROUP BY joint_type, day_no
