-- The feature rows after the override, each with the list of rules that it breaks.
SELECT
    *,
    list_filter([
        CASE WHEN procedure_id IS NULL THEN 'procedure_id:not_null'
             WHEN NOT regexp_full_match(procedure_id, 'PRC_\p{Nd}{6,}') THEN 'procedure_id:regex' END,
        CASE WHEN patient_id IS NULL THEN 'patient_id:not_null'
             WHEN NOT regexp_full_match(patient_id, 'PAT_\p{Nd}{4,}') THEN 'patient_id:regex' END,
        CASE WHEN hospital_id IS NULL THEN 'hospital_id:not_null' END,
        CASE WHEN joint_type IS NULL THEN 'joint_type:not_null'
             WHEN joint_type NOT IN ('HIP', 'KNEE') THEN 'joint_type:isin' END,
        CASE WHEN bmi IS NULL THEN 'bmi:not_null'
             WHEN bmi NOT BETWEEN 12 AND 80 THEN 'bmi:range' END,
        CASE WHEN age_at_procedure IS NULL THEN 'age_at_procedure:not_null'
             WHEN age_at_procedure NOT BETWEEN 18 AND 110 THEN 'age_at_procedure:range' END,
        CASE WHEN readmit_90day IS NULL THEN 'readmit_90day:not_null'
             WHEN readmit_90day NOT IN (0, 1) THEN 'readmit_90day:isin' END
    ], lambda broken: broken IS NOT NULL) AS failures
FROM (
    SELECT * REPLACE (CASE WHEN procedure_id = 'PRC_000005' THEN 999 ELSE bmi END AS bmi)
    FROM cohort_features
)
