-- The ten diagnoses with the most readmitted patients, per joint type.
WITH readmitted AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY joint_type) AS all_patients
    FROM cohort_build
    WHERE readmit_90day = 1 AND readmit_icd10 IS NOT NULL
),
counted AS (
    SELECT joint_type, readmit_icd10, all_patients, count(DISTINCT patient_id) AS patients
    FROM readmitted
    GROUP BY ALL
)
SELECT
    joint_type,
    row_number() OVER (PARTITION BY joint_type ORDER BY patients DESC, readmit_icd10) AS rank_no,
    readmit_icd10,
    mapped_label AS diagnosis_group,
    patients,
    100 * patients / all_patients AS share_pct
FROM counted
LEFT JOIN value_maps ON source_column = 'readmit_icd10' AND raw_code = readmit_icd10
QUALIFY rank_no <= 10
