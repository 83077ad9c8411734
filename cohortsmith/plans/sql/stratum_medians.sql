-- The clean medians per hospital and overall.
SELECT DISTINCT
    hospital_id,
    measure,
    count(x) OVER (PARTITION BY measure, hospital_id) AS n,
    median(x) OVER (PARTITION BY measure, hospital_id) AS stratum_median,
    median(x) OVER (PARTITION BY measure) AS global_median
FROM (
    SELECT
        hospital_id,
        unnest(['bmi', 'surgical_duration_min']) AS measure,
        unnest([nullif(bmi, 999), nullif(surgical_duration_min, 999)]) AS x
    FROM cohort_build
)
