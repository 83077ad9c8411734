-- The feature rows after the latest entry for each cell.
WITH winners AS (
    SELECT procedure_id AS target, column_name, CASE WHEN isfinite(new_value) THEN new_value END AS cell
    FROM manual_overrides
    QUALIFY row_number() OVER (
        PARTITION BY procedure_id, column_name ORDER BY entered_at DESC, override_id DESC
    ) = 1
),
corrected AS (
    SELECT
        features.* REPLACE (
            if(b.target IS NULL, bmi, b.cell) AS bmi,
            if(a.target IS NULL, age_at_procedure, a.cell) AS age_at_procedure,
            if(d.target IS NULL, surgical_duration_min, d.cell) AS surgical_duration_min
        ),
        list_count([b.target, a.target, d.target]) AS overridden_cells
    FROM cohort_features AS features
    LEFT JOIN winners AS b ON b.target = procedure_id AND b.column_name = 'bmi'
    LEFT JOIN winners AS a ON a.target = procedure_id AND a.column_name = 'age_at_procedure'
    LEFT JOIN winners AS d ON d.target = procedure_id AND d.column_name = 'surgical_duration_min'
)
SELECT
    procedure_id,
    patient_id,
    bmi,
    age_at_procedure,
    surgical_duration_min,
    overridden_cells,
    coalesce(
        regexp_full_match(procedure_id, 'PRC_\p{Nd}{6,}')
        AND regexp_full_match(patient_id, 'PAT_\p{Nd}{4,}')
        AND hospital_id IS NOT NULL
        AND joint_type IN ('HIP', 'KNEE')
        AND bmi BETWEEN 12 AND 80
        AND age_at_procedure BETWEEN 18 AND 110
        AND readmit_90day IN (0, 1),
        false
    ) AS is_valid
FROM corrected
