-- One row that accounts for every row of a run.
SELECT
    (SELECT count(*) FROM raw_procedures) AS procedure_rows,
    (SELECT count(*) FROM superseded_procedures) AS removed_rows,
    (SELECT count(*) FROM latest_procedure_per_patient) AS latest_rows,
    (SELECT count(*) FROM harmonize_sources) AS merged_rows,
    (SELECT count(*) FROM duration_outlier_list) AS outlier_rows,
    (SELECT count(*) FROM cohort_build) AS valid_rows,
    (SELECT count(*) FROM cohort_quarantine) AS invalid_rows
