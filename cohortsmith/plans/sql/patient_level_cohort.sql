-- One clean row per patient.
SELECT
    patient_id,
    procedure_id,
    hospital_id,
    procedure_date,
    joint_type,
    age_at_procedure,
    bmi,
    readmit_90day,
    count(*) OVER (PARTITION BY patient_id) AS cohort_rows
FROM cohort_build
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY readmit_90day DESC, bmi, age_at_procedure
) = 1
