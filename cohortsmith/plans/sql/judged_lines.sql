-- Each line of the hospitals' files with its typed fields and its status.
WITH typed AS (
    SELECT
        *,
        string_split(line_text, '|') AS f,
        CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[4] >= '0001'
             THEN try_cast(f[4] AS DATE) END AS day,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS code,
        CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(f[6] AS DOUBLE))
             THEN try_cast(f[6] AS DOUBLE) END AS minutes
    FROM extract_lines
)
SELECT
    *,
    f[4] <> '' AND day IS NULL AS bad_date,
    f[5] <> '' AND code IS NULL AS bad_code,
    f[6] <> '' AND minutes IS NULL AS bad_duration,
    CASE WHEN line_text IN ('', 'raw_proc_id|raw_pt_id|hosp_code|surg_dt|joint_cd|surg_time_min')
             THEN 'skipped'
         WHEN len(f) <> 6 THEN 'bad_field_count'
         WHEN bad_date OR bad_code OR bad_duration THEN 'bad_type'
         ELSE 'loaded' END AS status
FROM typed
