-- The ledger entry of each join type, from running all six joins.
WITH outputs (join_type, output_rows, output_cols) AS (
    SELECT 'inner', count(*), 9 FROM named_procedures JOIN named_patients USING (patient_id)
    UNION ALL
    SELECT 'left', count(*), 9 FROM named_procedures LEFT JOIN named_patients USING (patient_id)
    UNION ALL
    SELECT 'right', count(*), 9 FROM named_procedures RIGHT JOIN named_patients USING (patient_id)
    UNION ALL
    SELECT 'full', count(*), 10 FROM named_procedures FULL JOIN named_patients USING (patient_id)
    UNION ALL
    SELECT 'semi', count(*), 6 FROM named_procedures SEMI JOIN named_patients USING (patient_id)
    UNION ALL
    SELECT 'anti', count(*), 6 FROM named_procedures ANTI JOIN named_patients USING (patient_id)
),
steps AS (
    SELECT
        join_type,
        (SELECT count(*) FROM raw_procedures) AS left_rows,
        6::BIGINT AS left_cols,
        (SELECT count(*) FROM raw_patients) AS right_rows,
        4::BIGINT AS right_cols,
        output_rows,
        output_cols::BIGINT AS output_cols,
        (SELECT output_rows FROM outputs WHERE join_type = 'semi') AS matched_both
    FROM outputs
)
SELECT
    *,
    left_rows - matched_both AS left_only,
    coalesce(100 * left_only / nullif(left_rows, 0), 0) AS unmatched_pct
FROM steps
