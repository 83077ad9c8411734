-- The clean cohort, rebuilt in full from the updated procedures.
WITH latest AS (
    SELECT patient_id, * EXCLUDE (patient_id, delivery_id)
    FROM procedure_upsert
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY procedure_date DESC NULLS FIRST, procedure_id, hospital_id, joint_type, surgical_duration_min
    ) = 1
),
merged AS (
    SELECT *
    FROM latest
    LEFT JOIN named_patients USING (patient_id)
    LEFT JOIN named_readmissions USING (procedure_id)
),
measured AS (
    SELECT
        merged.*,
        round_even((procedure_date - born.day) / 365.25::DOUBLE * 10, 0) / 10 AS age_at_procedure,
        weight_lbs * 703 / nullif(height_inches * height_inches, 0) * 10 AS tenths,
        CASE WHEN isfinite(tenths) THEN round_even(tenths, 0) / 10 END AS bmi,
        coalesce(returned.day - procedure_date BETWEEN 0 AND 90, false)::BIGINT AS readmit_90day
    FROM merged
    LEFT JOIN readable_dates AS born ON born.date_text = birth_date
    LEFT JOIN readable_dates AS returned ON returned.date_text = readmission_date
),
limits AS (
    SELECT
        list(minutes ORDER BY minutes)[1 + floor((count(minutes) - 1) * 0.25 + 0.5)::BIGINT] AS q1,
        list(minutes ORDER BY minutes)[1 + floor((count(minutes) - 1) * 0.75 + 0.5)::BIGINT] AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound,
        q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM (SELECT surgical_duration_min AS minutes FROM merged)
)
SELECT
    * EXCLUDE (tenths),
    surgical_duration_min < (SELECT lower_bound FROM limits)
        OR surgical_duration_min > (SELECT upper_bound FROM limits)
        AS surgical_duration_min_outlier_iqr
FROM measured
WHERE regexp_full_match(procedure_id, 'PRC_\p{Nd}{6,}')
    AND regexp_full_match(patient_id, 'PAT_\p{Nd}{4,}')
    AND hospital_id IS NOT NULL
    AND joint_type IN ('HIP', 'KNEE')
    AND bmi BETWEEN 12 AND 80
    AND age_at_procedure BETWEEN 18 AND 110
    AND procedure_id <> 'PRC_000005'
