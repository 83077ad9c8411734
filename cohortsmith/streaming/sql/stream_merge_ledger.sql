-- The left merge of deliveries with baselines, counted per day of receipt.
SELECT
    received_at::DATE AS received_date,
    count(DISTINCT delivery_id) AS left_rows,
    count(DISTINCT delivery_id) FILTER (pt_ref_id IS NOT NULL) AS matched_both,
    left_rows - matched_both AS left_only,
    count(*) AS output_rows,
    100 * left_only / left_rows AS unmatched_pct
FROM standardized_deliveries
LEFT JOIN raw_patients ON pt_ref_id = patient_id
GROUP BY received_date
