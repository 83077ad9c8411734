-- The misspelt keys whose well-formed id the other table has in another spelling.
WITH links (link, source_table, side, far_side, prefix, digits) AS (VALUES
    ('procedure_to_patient', 'raw_procedures', 'operated patients', 'baselines', 'PAT', 4),
    ('procedure_to_patient', 'raw_patients', 'baselines', 'operated patients', 'PAT', 4),
    ('readmission_to_procedure', 'raw_readmissions', 'returns', 'operations', 'PRC', 6),
    ('readmission_to_procedure', 'raw_procedures', 'operations', 'returns', 'PRC', 6)
),
spellings AS (
    SELECT
        *,
        regexp_extract(
            translate(id, '０１２３４５６７８９' || chr(160), '0123456789 '),
            '(?i)^\s*' || prefix || '[-_\s]*0*([0-9]+)',
            1
        ) AS number,
        prefix || '_' || repeat('0', digits - length(number)) || nullif(number, '') AS meant
    FROM (SELECT side, id, count(*) AS n FROM tidied_keys GROUP BY ALL)
    JOIN links USING (side)
)
SELECT
    own.link,
    own.source_table,
    own.id AS key_value,
    own.n AS row_count,
    own.meant AS suggested_key,
    sum(far.n)::BIGINT AS partner_rows
FROM spellings AS own
JOIN spellings AS far ON far.side = own.far_side AND far.meant = own.meant AND far.id <> own.id
WHERE own.id <> own.meant
GROUP BY ALL
