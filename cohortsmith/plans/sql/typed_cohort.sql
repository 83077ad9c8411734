-- The clean cohort with real dates and a boolean outcome.
SELECT clean.* REPLACE (
    born.day AS birth_date, returned.day AS readmission_date, readmit_90day = 1 AS readmit_90day
)
FROM cohort_build AS clean
LEFT JOIN readable_dates AS born ON born.date_text = clean.birth_date
LEFT JOIN readable_dates AS returned ON returned.date_text = clean.readmission_date
