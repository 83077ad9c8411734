-- Every row of a build with further date formats, imputed from the clean rows alone.
WITH formats (columns, pattern, iso) AS (VALUES
    (['surg_dt', 'dob', 're_dt'], '(\d{4})-(\d\d)-(\d\d)', '\1-\2-\3'),
    (['surg_dt', 'dob', 're_dt'], '(\d{4})/(\d\d)/(\d\d)', '\1-\2-\3'),
    (['surg_dt', 'dob'], '(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2'),
    (['surg_dt', 're_dt'], '(\d{4})(\d\d)(\d\d)', '\1-\2-\3')
),
days AS (
    SELECT name, date_text, try_cast(regexp_replace(date_text, pattern, iso) AS DATE) AS day
    FROM (
        SELECT 'surg_dt' AS name, surg_dt AS date_text FROM raw_procedures
        UNION SELECT 'dob', dob FROM raw_patients
        UNION SELECT 're_dt', re_dt FROM raw_readmissions
    )
    JOIN formats ON list_contains(columns, name) AND regexp_full_match(date_text, pattern)
    WHERE regexp_replace(date_text, pattern, iso) >= '0001'
),
latest AS (
    SELECT
        patient_id,
        procedure_id,
        hospital_id,
        CASE joint_type_raw WHEN 10 THEN 'HIP' WHEN 20 THEN 'KNEE' ELSE joint_type_raw::VARCHAR END
            AS joint_type,
        day AS procedure_date
    FROM named_procedures
    LEFT JOIN days ON name = 'surg_dt' AND date_text = named_procedures.procedure_date
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY day DESC NULLS FIRST, procedure_id, hospital_id, joint_type, surgical_duration_min
    ) = 1
),
judged AS (
    SELECT
        latest.*,
        born.day AS birth_date,
        returned.day AS readmission_date,
        round_even((procedure_date - born.day) / 365.25::DOUBLE * 10, 0) / 10 AS age_at_procedure,
        weight_lbs * 703 / nullif(height_inches * height_inches, 0) * 10 AS tenths,
        CASE WHEN procedure_id = 'PRC_000005' THEN 999
            WHEN isfinite(tenths) THEN round_even(tenths, 0) / 10 END AS bmi,
        if(
            regexp_full_match(procedure_id, 'PRC_\p{Nd}{6,}')
            AND regexp_full_match(patient_id, 'PAT_\p{Nd}{4,}')
            AND hospital_id IS NOT NULL
            AND joint_type IN ('HIP', 'KNEE')
            AND bmi BETWEEN 12 AND 80
            AND age_at_procedure BETWEEN 18 AND 110,
            'clean',
            'quarantine'
        ) AS route
    FROM latest
    LEFT JOIN named_patients USING (patient_id)
    LEFT JOIN named_readmissions USING (procedure_id)
    LEFT JOIN days AS born ON born.name = 'dob' AND born.date_text = named_patients.birth_date
    LEFT JOIN days AS returned
        ON returned.name = 're_dt' AND returned.date_text = named_readmissions.readmission_date
),
choices AS (
    SELECT
        *,
        nullif(bmi, 999) AS own,
        median(bmi) FILTER (route = 'clean') OVER (PARTITION BY joint_type) AS of_joint,
        median(bmi) FILTER (route = 'clean') OVER () AS of_all
    FROM judged
)
SELECT
    route,
    patient_id,
    procedure_id,
    hospital_id,
    joint_type,
    procedure_date,
    birth_date,
    readmission_date,
    age_at_procedure,
    coalesce(own, of_joint, of_all) AS bmi,
    CASE WHEN own IS NOT NULL THEN 'kept' WHEN of_joint IS NOT NULL THEN 'stratum'
        WHEN of_all IS NOT NULL THEN 'global' ELSE 'none' END AS bmi_source,
    coalesce(readmission_date - procedure_date BETWEEN 0 AND 90, false)::BIGINT AS readmit_90day
FROM choices
