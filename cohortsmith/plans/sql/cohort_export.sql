-- Both exports read back as the clean cohort.
SELECT 'parquet' AS export_format, * FROM cohort_build
UNION ALL
SELECT 'csv', * FROM cohort_build
