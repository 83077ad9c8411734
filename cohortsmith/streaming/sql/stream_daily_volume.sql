-- The current versions of the delivered operations, per day and joint type.
SELECT
    procedure_date,
    joint_type,
    count(*) AS procedure_count,
    avg(nullif(surgical_duration_min, 999)) AS surg_mean
FROM newest_deliveries
WHERE procedure_date IS NOT NULL
GROUP BY procedure_date, joint_type
