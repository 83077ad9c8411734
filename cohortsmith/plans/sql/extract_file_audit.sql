-- The lines of each file by status.
SELECT
    file_name,
    count(*) AS total_lines,
    count(*) FILTER (status = 'skipped') AS skipped_lines,
    count(*) FILTER (status = 'loaded') AS loaded_lines,
    count(*) FILTER (status = 'bad_field_count') AS bad_field_count_lines,
    count(*) FILTER (status = 'bad_type') AS bad_type_lines,
    count(*) FILTER (status = 'bad_type' AND bad_date) AS bad_dates,
    count(*) FILTER (status = 'bad_type' AND bad_code) AS bad_codes,
    count(*) FILTER (status = 'bad_type' AND bad_duration) AS bad_durations,
    min(line_no) FILTER (status LIKE 'bad%') AS first_bad_line
FROM judged_lines
GROUP BY file_name
