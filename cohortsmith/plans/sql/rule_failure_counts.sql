-- How many rows break each of the thirteen rules.
WITH rules AS (
    SELECT column_name, unnest(checks) AS check_name
    FROM (VALUES
        ('procedure_id', ['not_null', 'regex']),
        ('patient_id', ['not_null', 'regex']),
        ('hospital_id', ['not_null']),
        ('joint_type', ['not_null', 'isin']),
        ('bmi', ['not_null', 'range']),
        ('age_at_procedure', ['not_null', 'range']),
        ('readmit_90day', ['not_null', 'isin'])
    ) AS declared (column_name, checks)
),
broken AS (SELECT unnest(failures) AS failure, len(failures) AS failures_in_row FROM judged_rows)
SELECT
    column_name,
    check_name,
    (SELECT count(*) FROM judged_rows) AS checked_rows,
    count(failure) AS failed_rows,
    count(failure) FILTER (failures_in_row = 1) AS sole_failure_rows
FROM rules
LEFT JOIN broken ON failure = column_name || ':' || check_name
GROUP BY column_name, check_name
