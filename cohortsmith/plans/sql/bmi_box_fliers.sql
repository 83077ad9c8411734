-- The points beyond the whiskers.
SELECT * EXCLUDE (q1, q3) FROM bmi_box_points WHERE side IS NOT NULL
