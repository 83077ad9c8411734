-- Each readmission record with its patient's latest operation on or before it.
WITH operations AS (
    SELECT * FROM standardize_procedures WHERE procedure_id IS NOT NULL AND patient_id <> 'PAT_0000'
),
owners AS (
    SELECT procedure_id, min(patient_id) AS patient_id
    FROM operations
    GROUP BY procedure_id
    HAVING count(DISTINCT patient_id) = 1
),
filed AS (
    SELECT row_number() OVER () AS record, procedure_id, day, patient_id
    FROM named_readmissions
    LEFT JOIN readable_dates ON date_text = readmission_date
    LEFT JOIN owners USING (procedure_id)
)
SELECT
    filed.procedure_id AS filed_procedure_id,
    day AS readmission_date,
    filed.patient_id,
    operations.procedure_id AS attributed_procedure_id,
    day - procedure_date AS days_after,
    coalesce(days_after <= 90, false)::BIGINT AS readmit_90day
FROM filed
LEFT JOIN operations ON operations.patient_id = filed.patient_id AND procedure_date <= day
QUALIFY row_number() OVER (
    PARTITION BY record
    ORDER BY procedure_date DESC, operations.procedure_id <> filed.procedure_id, operations.procedure_id
) = 1
