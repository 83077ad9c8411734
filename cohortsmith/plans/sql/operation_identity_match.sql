-- Each delivery against the stored rows of the same patient, hospital, day and joint.
SELECT
    sent.delivery_id,
    sent.procedure_id,
    count(kept.patient_id) AS stored_rows,
    CASE
        WHEN sent.patient_id IS NULL OR sent.patient_id = 'PAT_0000' OR sent.hospital_id IS NULL
            OR sent.procedure_date IS NULL OR sent.joint_type IS NULL THEN 'incomplete_key'
        WHEN stored_rows = 0 THEN 'unmatched'
        WHEN bool_or(kept.procedure_id = sent.procedure_id) THEN 'same_id'
        ELSE 'other_id'
    END AS status,
    min(kept.procedure_id) FILTER (kept.procedure_id IS DISTINCT FROM sent.procedure_id)
        AS other_procedure_id
FROM standardized_deliveries AS sent
LEFT JOIN (SELECT * FROM standardize_procedures WHERE patient_id <> 'PAT_0000') AS kept
    USING (patient_id, hospital_id, procedure_date, joint_type)
GROUP BY sent.delivery_id, sent.procedure_id, sent.patient_id, sent.hospital_id,
    sent.procedure_date, sent.joint_type
