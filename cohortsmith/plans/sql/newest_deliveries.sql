-- The delivery that stands for each delivered operation.
SELECT *
FROM standardized_deliveries
WHERE procedure_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY procedure_id ORDER BY received_at DESC, delivery_id DESC) = 1
