-- The six core tables after a build that stopped once the ledger was stored.
SELECT 'latest' AS output_name, count(*) AS row_count, true AS reused
FROM latest_procedure_per_patient
UNION ALL SELECT 'merged', count(*), true FROM harmonize_sources
UNION ALL SELECT 'ledger', count(*), true FROM cohort_merge_ledger
UNION ALL SELECT 'clean', count(*), false FROM cohort_build
UNION ALL SELECT 'quarantine', count(*), false FROM cohort_quarantine
UNION ALL SELECT 'imputed', count(*), false FROM quarantine_bmi_imputation
