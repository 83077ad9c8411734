-- The least-squares line of unflagged durations on age.
SELECT
    joint_type,
    count(*) AS n,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM (SELECT *, age_at_procedure AS x, surgical_duration_min AS y FROM cohort_build)
WHERE NOT surgical_duration_min_outlier_iqr
GROUP BY joint_type
