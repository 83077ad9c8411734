-- The sizes going in and out of the cohort's two merges.
WITH first_merge AS (
    SELECT * FROM latest_procedure_per_patient LEFT JOIN named_patients USING (patient_id)
),
steps AS (
    SELECT
        1::BIGINT AS step,
        'proc_JOIN_pat' AS step_name,
        'left' AS join_type,
        count(*) AS left_rows,
        6::BIGINT AS left_cols,
        (SELECT count(*) FROM named_patients) AS right_rows,
        4::BIGINT AS right_cols,
        (SELECT count(*) FROM first_merge) AS output_rows,
        9::BIGINT AS output_cols,
        count(*) FILTER (patient_id IN (SELECT patient_id FROM named_patients)) AS matched_both
    FROM latest_procedure_per_patient
    UNION ALL
    SELECT
        2::BIGINT AS step,
        'procpat_JOIN_readmission' AS step_name,
        'left' AS join_type,
        count(*) AS left_rows,
        9::BIGINT AS left_cols,
        (SELECT count(*) FROM named_readmissions) AS right_rows,
        3::BIGINT AS right_cols,
        (SELECT count(*) FROM harmonize_sources) AS output_rows,
        11::BIGINT AS output_cols,
        count(*) FILTER (procedure_id IN (SELECT procedure_id FROM named_readmissions)) AS matched_both
    FROM first_merge
)
SELECT
    *,
    left_rows - matched_both AS left_only,
    coalesce(100 * left_only / nullif(left_rows, 0), 0) AS unmatched_pct
FROM steps
