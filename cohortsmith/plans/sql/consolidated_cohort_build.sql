-- The clean rows that the procedures of all three channels give, after the manual overrides.
WITH offered AS (
    SELECT *, 'stored' AS origin, 1 AS precedence FROM standardize_procedures
    UNION ALL BY NAME SELECT
        * EXCLUDE (line_id, status, joint_type_raw),
        CASE joint_type_raw WHEN 10 THEN 'HIP' WHEN 20 THEN 'KNEE' ELSE joint_type_raw::VARCHAR END
            AS joint_type,
        'extract' AS origin,
        2 AS precedence
    FROM extract_file_load WHERE status = 'loaded'
    UNION ALL BY NAME SELECT * EXCLUDE (delivery_id, received_at), 'feed' AS origin, 3 AS precedence
    FROM newest_deliveries
),
standing AS (
    SELECT * EXCLUDE (precedence)
    FROM offered
    QUALIFY procedure_id IS NULL OR precedence = max(precedence) OVER (PARTITION BY procedure_id)
),
latest AS (
    SELECT patient_id, * EXCLUDE (patient_id)
    FROM standing
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY procedure_date DESC NULLS FIRST, procedure_id, hospital_id, joint_type, surgical_duration_min
    ) = 1
),
measured AS (
    SELECT
        merged.*,
        round_even((procedure_date - born.day) / 365.25::DOUBLE * 10, 0) / 10 AS age_at_procedure,
        weight_lbs * 703 / nullif(height_inches * height_inches, 0) * 10 AS tenths,
        CASE WHEN isfinite(tenths) THEN round_even(tenths, 0) / 10 END AS bmi,
        coalesce(returned.day - procedure_date BETWEEN 0 AND 90, false)::BIGINT AS readmit_90day
    FROM (
        SELECT *
        FROM latest
        LEFT JOIN named_patients USING (patient_id)
        LEFT JOIN named_readmissions USING (procedure_id)
    ) AS merged
    LEFT JOIN readable_dates AS born ON born.date_text = birth_date
    LEFT JOIN readable_dates AS returned ON returned.date_text = readmission_date
),
quartiles AS (
    SELECT
        list(minutes ORDER BY minutes)[1 + floor((count(minutes) - 1) * 0.25 + 0.5)::BIGINT] AS q1,
        list(minutes ORDER BY minutes)[1 + floor((count(minutes) - 1) * 0.75 + 0.5)::BIGINT] AS q3
    FROM (SELECT surgical_duration_min AS minutes FROM measured)
),
winners AS (
    SELECT procedure_id AS target, column_name, CASE WHEN isfinite(new_value) THEN new_value END AS cell
    FROM manual_overrides
    QUALIFY row_number() OVER (
        PARTITION BY procedure_id, column_name ORDER BY entered_at DESC, override_id DESC
    ) = 1
),
corrected AS (
    SELECT
        measured.* EXCLUDE (origin, tenths) REPLACE (
            if(b.target IS NULL, bmi, b.cell) AS bmi,
            if(a.target IS NULL, age_at_procedure, a.cell) AS age_at_procedure,
            if(d.target IS NULL, surgical_duration_min, d.cell) AS surgical_duration_min
        ),
        measured.surgical_duration_min NOT BETWEEN (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles)
            AND (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles) AS surgical_duration_min_outlier_iqr,
        origin,
        list_count([b.target, a.target, d.target]) AS overridden_cells
    FROM measured
    LEFT JOIN winners AS b ON b.target = procedure_id AND b.column_name = 'bmi'
    LEFT JOIN winners AS a ON a.target = procedure_id AND a.column_name = 'age_at_procedure'
    LEFT JOIN winners AS d ON d.target = procedure_id AND d.column_name = 'surgical_duration_min'
)
SELECT *
FROM corrected
WHERE regexp_full_match(procedure_id, 'PRC_\p{Nd}{6,}')
    AND regexp_full_match(patient_id, 'PAT_\p{Nd}{4,}')
    AND hospital_id IS NOT NULL
    AND joint_type IN ('HIP', 'KNEE')
    AND bmi BETWEEN 12 AND 80
    AND age_at_procedure BETWEEN 18 AND 110
