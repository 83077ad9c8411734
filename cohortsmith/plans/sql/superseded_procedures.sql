-- The rows that deduplication removes, beside the row that it keeps.
SELECT
    gone.patient_id,
    gone.procedure_id,
    gone.procedure_date,
    kept.procedure_id AS kept_procedure_id,
    kept.procedure_date - gone.procedure_date AS days_before_kept,
    CASE WHEN gone IS NOT DISTINCT FROM kept THEN 'copy'
         WHEN gone.procedure_date IS NOT DISTINCT FROM kept.procedure_date THEN 'tie'
         WHEN kept.procedure_date IS NULL THEN 'kept_undated'
         ELSE 'older' END AS reason
FROM (
    SELECT patient_id, * EXCLUDE (patient_id) FROM standardize_procedures
    EXCEPT ALL
    SELECT * FROM latest_procedure_per_patient
) AS gone
JOIN latest_procedure_per_patient AS kept ON gone.patient_id IS NOT DISTINCT FROM kept.patient_id
