-- The inner and outer limits of each measure, and the rows beyond them.
WITH measured AS (
    SELECT
        unnest(['age_at_procedure', 'bmi', 'surgical_duration_min']) AS measure,
        unnest([age_at_procedure, bmi, surgical_duration_min]) AS x
    FROM cohort_features
),
wanted AS (
    SELECT unnest(['age_at_procedure', 'bmi', 'surgical_duration_min']) AS measure, *
    FROM (VALUES ('inner', 1.5), ('outer', 3.0)) AS factors (fence, k)
),
limits AS (
    SELECT
        measure,
        fence,
        count(x) AS n,
        list(x ORDER BY x)[1 + floor((count(x) - 1) * 0.25 + 0.5)::BIGINT] AS q1,
        list(x ORDER BY x)[1 + floor((count(x) - 1) * 0.75 + 0.5)::BIGINT] AS q3,
        q1 - k * (q3 - q1) AS lower_bound,
        q3 + k * (q3 - q1) AS upper_bound
    FROM wanted LEFT JOIN measured USING (measure)
    GROUP BY measure, fence, k
)
SELECT
    limits.*,
    count(*) FILTER (x < lower_bound) AS below_rows,
    count(*) FILTER (x > upper_bound) AS above_rows
FROM limits LEFT JOIN measured USING (measure)
GROUP BY ALL
