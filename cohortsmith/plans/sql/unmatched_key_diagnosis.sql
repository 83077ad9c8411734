-- The rows of each link by why they match or do not.
WITH links (link, side, far_side) AS (VALUES
    ('procedure_to_patient', 'operated patients', 'baselines'),
    ('patient_to_procedure', 'baselines', 'operated patients'),
    ('readmission_to_procedure', 'returns', 'operations')
),
judged AS (
    SELECT link, CASE
        WHEN own.id IS NULL THEN 'null_key'
        WHEN own.id IN (SELECT id FROM tidied_keys WHERE side = far_side) THEN 'matched'
        WHEN own.tidy IN (SELECT tidy FROM tidied_keys WHERE side = far_side) THEN 'near_match'
        ELSE 'absent' END AS outcome
    FROM links JOIN tidied_keys AS own USING (side)
)
SELECT link, outcome, count(judged.link) AS row_count
FROM (SELECT link, unnest(['null_key', 'matched', 'near_match', 'absent']) AS outcome FROM links)
LEFT JOIN judged USING (link, outcome)
GROUP BY link, outcome
