-- A missing BMI becomes the joint type's clean median, or else the quarantine's own median.
SELECT quarantined.* REPLACE (
    coalesce(
        nullif(bmi, 999),
        joint_median,
        (SELECT median(nullif(bmi, 999)) FROM cohort_quarantine)
    ) AS bmi
)
FROM cohort_quarantine AS quarantined
LEFT JOIN (SELECT joint_type, median(bmi) AS joint_median FROM cohort_build GROUP BY ALL)
    USING (joint_type)
