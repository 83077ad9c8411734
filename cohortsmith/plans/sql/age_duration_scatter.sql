-- Every clean row that has a duration, as a point.
SELECT joint_type, age_at_procedure, surgical_duration_min
FROM cohort_build
WHERE surgical_duration_min IS NOT NULL
