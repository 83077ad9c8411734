-- With a 0/1 predictor, least squares gives one line per outcome, with their pooled slope.
WITH outcomes AS (
    SELECT
        joint_type,
        readmit_90day,
        avg(age_at_procedure) AS mean_age,
        avg(bmi) AS mean_bmi,
        count(DISTINCT age_at_procedure) AS ages,
        regr_sxx(bmi, age_at_procedure) AS sxx,
        regr_sxy(bmi, age_at_procedure) AS sxy
    FROM cohort_build
    GROUP BY ALL
),
lines AS (
    SELECT *, sum(sxy) OVER joint / sum(sxx) OVER joint AS slope
    FROM outcomes
    WINDOW joint AS (PARTITION BY joint_type)
    QUALIFY count(*) OVER joint = 2 AND max(ages) OVER joint > 1
)
SELECT
    procedure_id,
    patient_id,
    joint_type,
    age_at_procedure,
    readmit_90day,
    CASE WHEN slope IS NOT NULL
         THEN least(greatest(mean_bmi + slope * (age_at_procedure - mean_age), 12), 80) END
        AS imputed_bmi
FROM cohort_quarantine
LEFT JOIN lines USING (joint_type, readmit_90day)
WHERE coalesce(bmi, 999) = 999
    AND joint_type IN ('HIP', 'KNEE')
    AND age_at_procedure BETWEEN 18 AND 110
