-- One row: the quartiles and outlier limits of the merged rows' durations.
SELECT
    list(minutes ORDER BY minutes)[1 + floor((count(minutes) - 1) * 0.25 + 0.5)::BIGINT] AS q1,
    list(minutes ORDER BY minutes)[1 + floor((count(minutes) - 1) * 0.75 + 0.5)::BIGINT] AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_bound,
    q3 + 1.5 * (q3 - q1) AS upper_bound
FROM (SELECT surgical_duration_min AS minutes FROM harmonize_sources)
