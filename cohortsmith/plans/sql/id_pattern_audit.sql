-- Each id column against its fixed-width pattern.
WITH formats (source_table, column_name, pattern) AS (VALUES
    ('raw_procedures', 'raw_proc_id', 'PRC_\p{Nd}{6}'),
    ('raw_procedures', 'raw_pt_id', 'PAT_\p{Nd}{4}'),
    ('raw_patients', 'pt_ref_id', 'PAT_\p{Nd}{4}'),
    ('raw_readmissions', 'case_ref_id', 'PRC_\p{Nd}{6}')
),
ids (id_column, id) AS (
    SELECT 'raw_proc_id', raw_proc_id FROM raw_procedures
    UNION ALL SELECT 'raw_pt_id', raw_pt_id FROM raw_procedures
    UNION ALL SELECT 'pt_ref_id', pt_ref_id FROM raw_patients
    UNION ALL SELECT 'case_ref_id', case_ref_id FROM raw_readmissions
),
shapes AS (
    SELECT id_column, regexp_replace(id, '\p{Nd}', '0', 'g') AS shape, count(*) AS n
    FROM ids
    GROUP BY ALL
)
SELECT
    source_table,
    column_name,
    coalesce(sum(n) FILTER (shape IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (regexp_full_match(shape, pattern)), 0)::BIGINT AS fitting_rows,
    coalesce(sum(n) FILTER (regexp_full_match(shape, pattern || '0+')), 0)::BIGINT AS wider_rows,
    coalesce(sum(n) FILTER (NOT regexp_full_match(shape, pattern || '0*')), 0)::BIGINT
        AS malformed_rows
FROM formats
LEFT JOIN shapes ON id_column = column_name
GROUP BY source_table, column_name
