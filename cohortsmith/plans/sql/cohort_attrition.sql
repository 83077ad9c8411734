-- Each row is excluded at the first column whose rules it breaks.
WITH steps (step, column_name) AS (VALUES
    (1, 'procedure_id'), (2, 'patient_id'), (3, 'hospital_id'), (4, 'joint_type'),
    (5, 'bmi'), (6, 'age_at_procedure'), (7, 'readmit_90day')
),
counted AS (
    SELECT
        step,
        column_name,
        count(failures) AS excluded_rows,
        ((SELECT count(*) FROM judged_rows) - sum(count(failures)) OVER (ORDER BY step))::BIGINT
            AS remaining_rows
    FROM steps
    LEFT JOIN judged_rows ON split_part(failures[1], ':', 1) = column_name
    GROUP BY step, column_name
)
SELECT
    step::BIGINT AS step,
    column_name,
    excluded_rows + remaining_rows AS entering_rows,
    excluded_rows,
    remaining_rows
FROM counted
