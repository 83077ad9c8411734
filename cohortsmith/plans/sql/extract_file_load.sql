-- Loaded lines with their values, and rejected lines without.
SELECT
    line_id,
    status,
    nullif(f[1], '') AS procedure_id,
    nullif(f[2], '') AS patient_id,
    nullif(f[3], '') AS hospital_id,
    day AS procedure_date,
    code AS joint_type_raw,
    minutes AS surgical_duration_min
FROM judged_lines
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, status FROM judged_lines WHERE status LIKE 'bad%'
