-- The clean cohort.
SELECT * EXCLUDE (failures) FROM judged_rows WHERE len(failures) = 0
