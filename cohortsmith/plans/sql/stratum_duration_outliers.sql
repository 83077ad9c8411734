-- Each operation against the limits of its hospital and joint type.
WITH limits AS (
    SELECT
        hospital_id AS hospital,
        joint_type AS joint,
        list(x ORDER BY x)[1 + floor((count(x) - 1) * 0.25 + 0.5)::BIGINT] AS q1,
        list(x ORDER BY x)[1 + floor((count(x) - 1) * 0.75 + 0.5)::BIGINT] AS q3
    FROM (SELECT *, surgical_duration_min AS x FROM standardize_procedures)
    GROUP BY hospital_id, joint_type
)
SELECT
    procedure_id,
    hospital_id,
    joint_type,
    surgical_duration_min,
    q1 - 1.5 * (q3 - q1) AS lower_bound,
    q3 + 1.5 * (q3 - q1) AS upper_bound,
    surgical_duration_min NOT BETWEEN lower_bound AND upper_bound AS is_outlier
FROM standardize_procedures
JOIN limits ON hospital IS NOT DISTINCT FROM hospital_id AND joint IS NOT DISTINCT FROM joint_type
