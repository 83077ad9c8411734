-- The quarantined rows with the rules that they break.
SELECT
    procedure_id,
    patient_id,
    hospital_id,
    array_to_string(failures, ',') AS failed_rules,
    len(failures) AS failed_count
FROM judged_rows
WHERE len(failures) > 0
