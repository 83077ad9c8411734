-- The summary of every hospital, every region and the registry.
WITH placed AS (
    SELECT
        *,
        unnest(['hospital', 'region', 'registry']) AS level,
        unnest([hospital_id, coalesce(mapped_label, 'UNMAPPED'), 'ALL']) AS unit
    FROM cohort_build
    LEFT JOIN value_maps ON source_column = 'hospital_id' AND raw_code = hospital_id
)
SELECT
    level,
    unit,
    coalesce(joint_type, 'ALL') AS joint_type,
    count(*) AS n_count,
    avg(age_at_procedure) AS age_mean,
    stddev_samp(age_at_procedure) AS age_std,
    median(bmi) AS bmi_median,
    list(bmi ORDER BY bmi)[1 + floor((count(bmi) - 1) * 0.25 + 0.5)::BIGINT] AS bmi_q25,
    list(bmi ORDER BY bmi)[1 + floor((count(bmi) - 1) * 0.75 + 0.5)::BIGINT] AS bmi_q75,
    avg(surgical_duration_min) AS surg_mean,
    stddev_samp(surgical_duration_min) AS surg_std,
    100 * avg(readmit_90day) AS readmit_pct
FROM placed
GROUP BY GROUPING SETS ((level, unit, placed.joint_type), (level, unit))
