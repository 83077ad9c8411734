-- The patients whose operation in the clean cohort differs before and after the feed.
WITH earlier AS (
    SELECT DISTINCT
        patient_id, procedure_id, hospital_id, procedure_date, surgical_duration_min, joint_type
    FROM cohort_build
),
later AS (
    SELECT DISTINCT
        patient_id, procedure_id, hospital_id, procedure_date, surgical_duration_min, joint_type
    FROM cohort_incremental_refresh
)
SELECT
    coalesce(earlier.patient_id, later.patient_id) AS patient_id,
    CASE WHEN earlier.patient_id IS NULL THEN 'entered'
         WHEN later.patient_id IS NULL THEN 'left'
         ELSE 'changed' END AS change_type,
    earlier.procedure_id AS old_procedure_id,
    later.procedure_id AS new_procedure_id
FROM earlier FULL JOIN later ON earlier.patient_id = later.patient_id
WHERE earlier IS DISTINCT FROM later
