-- Each distinct operation with its readmission days.
SELECT
    operation.*,
    count(DISTINCT readmission_date) AS readmission_count,
    (count(readmission_date) > 0)::BIGINT AS readmit_90day,
    min(readmission_date - procedure_date) AS days_to_readmission
FROM standardize_procedures AS operation
LEFT JOIN dated_readmissions
    ON case_ref_id = procedure_id
    AND readmission_date >= procedure_date
    AND readmission_date <= procedure_date + 90
GROUP BY ALL
