-- The points per cell of 5 years by 10 minutes.
SELECT
    joint_type,
    5 * floor(age_at_procedure / 5) AS age_from,
    10 * floor(surgical_duration_min / 10) AS duration_from,
    count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY joint_type) AS share_pct
FROM age_duration_scatter
GROUP BY joint_type, age_from, duration_from
