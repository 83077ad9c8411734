-- Each delivery with each of its baseline records, and its route.
WITH measured AS (
    SELECT
        *,
        round_even((procedure_date - born.day) / 365.25::DOUBLE * 10, 0) / 10 AS age_at_procedure,
        weight_lbs * 703 / nullif(height_inches * height_inches, 0) * 10 AS tenths,
        CASE WHEN isfinite(tenths) THEN round_even(tenths, 0) / 10 END AS bmi
    FROM standardized_deliveries
    LEFT JOIN named_patients USING (patient_id)
    LEFT JOIN readable_dates AS born ON born.date_text = birth_date
)
SELECT
    delivery_id,
    procedure_id,
    patient_id,
    hospital_id,
    joint_type,
    age_at_procedure,
    bmi,
    CASE WHEN regexp_full_match(procedure_id, 'PRC_\p{Nd}{6,}')
        AND regexp_full_match(patient_id, 'PAT_\p{Nd}{4,}')
        AND hospital_id IS NOT NULL
        AND joint_type IN ('HIP', 'KNEE')
        AND bmi BETWEEN 12 AND 80
        AND age_at_procedure BETWEEN 18 AND 110
        THEN 'clean' ELSE 'quarantine' END AS route
FROM measured
