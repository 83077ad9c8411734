-- One whole row per patient and joint; a dated row beats an undated one.
SELECT patient_id, * EXCLUDE (patient_id)
FROM standardize_procedures
WHERE patient_id IS NOT NULL AND joint_type IN ('HIP', 'KNEE')
QUALIFY row_number() OVER (
    PARTITION BY patient_id, joint_type
    ORDER BY procedure_date DESC NULLS LAST, procedure_id, hospital_id, surgical_duration_min
) = 1
