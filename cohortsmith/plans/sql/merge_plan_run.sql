-- The ledger of the plan that gives each readmission its operation and baseline.
WITH first_merge AS (SELECT * FROM named_readmissions JOIN named_procedures USING (procedure_id)),
second_merge AS (SELECT * FROM first_merge LEFT JOIN named_patients USING (patient_id)),
steps AS (
    SELECT
        1::BIGINT AS step,
        'readm_JOIN_proc' AS step_name,
        'inner' AS join_type,
        count(*) AS left_rows,
        3::BIGINT AS left_cols,
        (SELECT count(*) FROM named_procedures) AS right_rows,
        6::BIGINT AS right_cols,
        (SELECT count(*) FROM first_merge) AS output_rows,
        8::BIGINT AS output_cols,
        count(*) FILTER (procedure_id IN (SELECT procedure_id FROM named_procedures)) AS matched_both
    FROM named_readmissions
    UNION ALL
    SELECT
        2::BIGINT AS step,
        'readmproc_JOIN_pat' AS step_name,
        'left' AS join_type,
        count(*) AS left_rows,
        8::BIGINT AS left_cols,
        (SELECT count(*) FROM named_patients) AS right_rows,
        4::BIGINT AS right_cols,
        (SELECT count(*) FROM second_merge) AS output_rows,
        11::BIGINT AS output_cols,
        count(*) FILTER (patient_id IN (SELECT patient_id FROM named_patients)) AS matched_both
    FROM first_merge
)
SELECT
    *,
    left_rows - matched_both AS left_only,
    coalesce(100 * left_only / nullif(left_rows, 0), 0) AS unmatched_pct
FROM steps
