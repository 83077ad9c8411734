-- The deliveries outside the limits of the stored history.
WITH limits AS (
    SELECT
        list(minutes ORDER BY minutes)[1 + floor((count(minutes) - 1) * 0.25 + 0.5)::BIGINT] AS q1,
        list(minutes ORDER BY minutes)[1 + floor((count(minutes) - 1) * 0.75 + 0.5)::BIGINT] AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound,
        q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM (SELECT surgical_duration_min AS minutes FROM named_procedures)
)
SELECT delivery_id, procedure_id, hospital_id, surgical_duration_min, lower_bound, upper_bound
FROM standardized_deliveries
JOIN limits ON surgical_duration_min NOT BETWEEN lower_bound AND upper_bound
