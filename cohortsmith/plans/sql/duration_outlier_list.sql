-- The flagged feature rows and the limits that they crossed.
SELECT
    procedure_id,
    hospital_id,
    surgical_duration_min,
    (SELECT lower_bound FROM duration_fences) AS lower_bound,
    (SELECT upper_bound FROM duration_fences) AS upper_bound
FROM cohort_features
WHERE surgical_duration_min_outlier_iqr
