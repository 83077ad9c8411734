-- Percentiles of the known durations.
SELECT
    hospital_id,
    joint_type,
    n,
    sorted[1 + ((n - 1) * 5 + 50) // 100] AS p05,
    sorted[1 + ((n - 1) * 25 + 50) // 100] AS p25,
    list_median(sorted) AS median,
    sorted[1 + ((n - 1) * 75 + 50) // 100] AS p75,
    sorted[1 + ((n - 1) * 95 + 50) // 100] AS p95
FROM (
    SELECT hospital_id, joint_type, count(*) AS n, list_sort(list(surgical_duration_min)) AS sorted
    FROM standardize_procedures
    WHERE surgical_duration_min <> 999
    GROUP BY hospital_id, joint_type
)
