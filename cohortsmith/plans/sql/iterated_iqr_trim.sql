-- Each hospital's sorted durations are trimmed until a pass removes nothing.
WITH RECURSIVE passes AS (
    SELECT
        hospital_id,
        -1::BIGINT AS rounds,
        list_sort(list(surgical_duration_min)) AS kept,
        count(*) AS all_rows,
        NULL::DOUBLE AS lower_bound,
        NULL::DOUBLE AS upper_bound,
        false AS is_stable
    FROM named_procedures
    WHERE surgical_duration_min IS NOT NULL
    GROUP BY hospital_id
    UNION ALL
    SELECT hospital_id, rounds + 1, inside, all_rows, low, high, len(inside) = len(kept)
    FROM (
        SELECT *, list_filter(kept, lambda x: x BETWEEN low AND high) AS inside
        FROM (
            SELECT
                *,
                kept[1 + floor((len(kept) - 1) * 0.25 + 0.5)::BIGINT] AS q1,
                kept[1 + floor((len(kept) - 1) * 0.75 + 0.5)::BIGINT] AS q3,
                q1 - 1.5 * (q3 - q1) AS low,
                q3 + 1.5 * (q3 - q1) AS high
            FROM passes
            WHERE NOT is_stable
        )
    )
)
SELECT
    hospital_id,
    rounds,
    len(kept) AS kept_rows,
    all_rows - len(kept) AS removed_rows,
    lower_bound,
    upper_bound
FROM passes
WHERE is_stable
