-- Every date text in the sources that names a real day, and that day.
SELECT date_text, try_cast(date_text AS DATE) AS day
FROM (
    SELECT surg_dt AS date_text FROM raw_procedures
    UNION SELECT surg_dt FROM procedure_feed
    UNION SELECT dob FROM raw_patients
    UNION SELECT re_dt FROM raw_readmissions
)
WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND date_text >= '0001'
    AND try_cast(date_text AS DATE) IS NOT NULL
