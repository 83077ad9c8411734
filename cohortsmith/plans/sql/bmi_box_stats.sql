-- The boxes and whiskers of BMI.
SELECT
    joint_type,
    readmit_label,
    count(*) AS n,
    q1,
    median(bmi) AS median,
    q3,
    least(min(bmi) FILTER (side IS NULL), q1) AS whisker_low,
    greatest(max(bmi) FILTER (side IS NULL), q3) AS whisker_high,
    count(side) AS flier_count
FROM bmi_box_points
GROUP BY joint_type, readmit_label, q1, q3
