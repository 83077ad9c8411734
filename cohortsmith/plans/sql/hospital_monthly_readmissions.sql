-- Volume and readmissions per hospital, joint type and month.
SELECT
    *,
    100 * readmit_count / procedure_count AS readmit_pct,
    100 * procedure_count / sum(procedure_count) OVER (PARTITION BY joint_type, month_start)
        AS volume_share_pct
FROM (
    SELECT
        hospital_id,
        joint_type,
        date_trunc('month', procedure_date)::DATE AS month_start,
        count(*) AS procedure_count,
        sum(readmit_90day)::BIGINT AS readmit_count
    FROM procedure_outcomes
    WHERE joint_type IN ('HIP', 'KNEE') AND hospital_id IS NOT NULL AND procedure_date IS NOT NULL
    GROUP BY ALL
)
