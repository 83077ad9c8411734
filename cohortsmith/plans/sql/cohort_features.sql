-- The merged rows with age, BMI and both flags.
WITH measured AS (
    SELECT
        merged.*,
        round_even((procedure_date - born.day) / 365.25::DOUBLE * 10, 0) / 10 AS age_at_procedure,
        weight_lbs * 703 / nullif(height_inches * height_inches, 0) * 10 AS tenths,
        CASE WHEN isfinite(tenths) THEN round_even(tenths, 0) / 10 END AS bmi,
        coalesce(returned.day - procedure_date BETWEEN 0 AND 90, false)::BIGINT AS readmit_90day
    FROM harmonize_sources AS merged
    LEFT JOIN readable_dates AS born ON born.date_text = birth_date
    LEFT JOIN readable_dates AS returned ON returned.date_text = readmission_date
)
SELECT
    * EXCLUDE (tenths),
    surgical_duration_min < (SELECT lower_bound FROM duration_fences)
        OR surgical_duration_min > (SELECT upper_bound FROM duration_fences)
        AS surgical_duration_min_outlier_iqr
FROM measured
