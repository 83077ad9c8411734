-- Each cell takes the first of its own value, its hospital's median and the overall median.
WITH choices AS (
    SELECT
        procedure_id,
        patient_id,
        hospital_id,
        nullif(bmi, 999) AS own_bmi,
        local_bmi,
        (SELECT median(nullif(bmi, 999)) FROM cohort_build) AS overall_bmi,
        nullif(surgical_duration_min, 999) AS own_minutes,
        local_minutes,
        (SELECT median(nullif(surgical_duration_min, 999)) FROM cohort_build) AS overall_minutes
    FROM cohort_quarantine
    LEFT JOIN (
        SELECT
            hospital_id,
            median(nullif(bmi, 999)) AS local_bmi,
            median(nullif(surgical_duration_min, 999)) AS local_minutes
        FROM cohort_build
        GROUP BY hospital_id
    ) USING (hospital_id)
)
SELECT
    procedure_id,
    patient_id,
    hospital_id,
    coalesce(own_bmi, local_bmi, overall_bmi) AS bmi,
    CASE WHEN own_bmi IS NOT NULL THEN 'kept'
         WHEN local_bmi IS NOT NULL THEN 'stratum'
         WHEN overall_bmi IS NOT NULL THEN 'global'
         ELSE 'none' END AS bmi_source,
    coalesce(own_minutes, local_minutes, overall_minutes) AS surgical_duration_min,
    CASE WHEN own_minutes IS NOT NULL THEN 'kept'
         WHEN local_minutes IS NOT NULL THEN 'stratum'
         WHEN overall_minutes IS NOT NULL THEN 'global'
         ELSE 'none' END AS duration_source
FROM choices
