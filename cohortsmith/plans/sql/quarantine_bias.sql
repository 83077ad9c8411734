-- The valid values of quarantined rows against those of clean rows.
SELECT
    measure,
    count(x) FILTER (is_clean) AS clean_n,
    avg(x) FILTER (is_clean) AS clean_mean,
    count(x) FILTER (NOT is_clean) AS quarantine_n,
    avg(x) FILTER (NOT is_clean) AS quarantine_mean,
    (quarantine_mean - clean_mean)
        / nullif(sqrt((var_samp(x) FILTER (is_clean) + var_samp(x) FILTER (NOT is_clean)) / 2), 0)
        AS standardized_difference
FROM (
    SELECT
        len(failures) = 0 AS is_clean,
        unnest(['age_at_procedure', 'bmi', 'surgical_duration_min', 'readmit_90day']) AS measure,
        unnest([
            CASE WHEN age_at_procedure BETWEEN 18 AND 110 THEN age_at_procedure END,
            CASE WHEN bmi BETWEEN 12 AND 80 THEN bmi END,
            nullif(surgical_duration_min, 999),
            CASE WHEN procedure_date IS NOT NULL AND regexp_full_match(procedure_id, 'PRC_\p{Nd}{6,}')
                THEN readmit_90day END
        ]) AS x
    FROM judged_rows
)
GROUP BY measure
