-- Each hospital's stored rows against its deliveries, with the Kolmogorov-Smirnov distance.
WITH sides AS (
    SELECT
        hospital_id,
        is_stored,
        nullif(surgical_duration_min, 999) AS minutes,
        procedure_id IS NULL OR patient_id IS NULL OR hospital_id IS NULL OR procedure_date IS NULL
            OR joint_type IS NULL OR minutes IS NULL AS is_incomplete
    FROM (
        SELECT *, true AS is_stored FROM standardize_procedures
        UNION ALL BY NAME SELECT *, false AS is_stored FROM standardized_deliveries
    )
),
gaps AS (
    SELECT
        *,
        nullif(count(minutes) FILTER (is_stored) OVER hospital, 0) AS n,
        nullif(count(minutes) FILTER (NOT is_stored) OVER hospital, 0) AS m,
        abs(count(minutes) FILTER (is_stored) OVER up_to_here / n
            - count(minutes) FILTER (NOT is_stored) OVER up_to_here / m) AS gap
    FROM sides
    WINDOW hospital AS (PARTITION BY hospital_id),
        up_to_here AS (PARTITION BY hospital_id ORDER BY minutes)
)
SELECT
    hospital_id,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS delivered_rows,
    100 * avg(is_incomplete::INT) FILTER (is_stored) AS stored_incomplete_pct,
    100 * avg(is_incomplete::INT) FILTER (NOT is_stored) AS delivered_incomplete_pct,
    max(gap) AS duration_distance,
    max(gap) > 1.358 * sqrt(1 / max(n) + 1 / max(m)) AS duration_drift
FROM gaps
GROUP BY hospital_id
