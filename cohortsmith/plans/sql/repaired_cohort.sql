-- The rows whose only fault, if any, is a BMI that a clean median can replace.
WITH medians AS (
    SELECT
        joint_type,
        median(bmi) AS usual_bmi,
        median(nullif(surgical_duration_min, 999)) AS usual_minutes
    FROM cohort_build
    GROUP BY joint_type
)
SELECT
    patient_id,
    procedure_id,
    hospital_id,
    joint_type,
    age_at_procedure,
    if(len(failures) = 0, bmi, usual_bmi) AS bmi,
    coalesce(nullif(surgical_duration_min, 999), usual_minutes) AS surgical_duration_min,
    readmit_90day,
    len(failures) > 0 AS bmi_imputed,
    nullif(judged.surgical_duration_min, 999) IS NULL AND usual_minutes IS NOT NULL
        AS duration_imputed,
    len(failures) > 0 AS recovered
FROM judged_rows AS judged
JOIN medians USING (joint_type)
WHERE list_has_all(['bmi:not_null', 'bmi:range'], failures)
