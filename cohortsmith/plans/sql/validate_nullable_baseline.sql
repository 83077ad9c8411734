-- The baseline records without sentinels, judged by a contract with optional columns.
SELECT
    *,
    coalesce(regexp_full_match(patient_id, 'PAT_\p{Nd}{4,}'), false)
        AND coalesce(regexp_full_match(birth_date, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}'), true)
        AND coalesce(height_inches BETWEEN 48 AND 90, true)
        AND coalesce(weight_lbs BETWEEN 60 AND 700, true) AS is_valid
FROM (
    SELECT * REPLACE (
        nullif(height_inches, 999) AS height_inches, nullif(weight_lbs, 999) AS weight_lbs
    )
    FROM named_patients
)
