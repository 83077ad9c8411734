-- The baseline records under their standard names, with only finite numbers.
SELECT
    pt_ref_id AS patient_id,
    dob AS birth_date,
    CASE WHEN isfinite(ht_in) THEN ht_in END AS height_inches,
    CASE WHEN isfinite(wt_lbs) THEN wt_lbs END AS weight_lbs
FROM raw_patients
