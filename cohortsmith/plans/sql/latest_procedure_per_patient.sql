-- One whole row per patient; an undated row beats every date.
SELECT patient_id, * EXCLUDE (patient_id)
FROM standardize_procedures
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY procedure_date DESC NULLS FIRST, procedure_id, hospital_id, joint_type, surgical_duration_min
) = 1
