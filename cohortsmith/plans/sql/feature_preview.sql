-- The first five feature rows.
SELECT * FROM cohort_features ORDER BY ALL NULLS LAST LIMIT 5
