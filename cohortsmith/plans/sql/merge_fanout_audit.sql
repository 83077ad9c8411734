-- The keys with several partners in each of the cohort's merges.
WITH left_keys (step, key_value, left_rows) AS (
    SELECT 1::BIGINT, patient_id, count(*) FROM latest_procedure_per_patient GROUP BY patient_id
    UNION ALL
    SELECT 2, procedure_id, count(*)
    FROM latest_procedure_per_patient LEFT JOIN named_patients USING (patient_id)
    GROUP BY procedure_id
),
right_keys (step, key_value, right_rows) AS (
    SELECT 1, pt_ref_id, count(*) FROM raw_patients GROUP BY pt_ref_id
    UNION ALL
    SELECT 2, case_ref_id, count(*) FROM raw_readmissions GROUP BY case_ref_id
)
SELECT *, left_rows * (right_rows - 1) AS added_rows
FROM left_keys JOIN right_keys USING (step, key_value)
WHERE right_rows >= 2
