-- The stored rows that no delivery replaces, and the newest delivery of each operation.
SELECT *, NULL::BIGINT AS delivery_id
FROM standardize_procedures ANTI JOIN newest_deliveries USING (procedure_id)
UNION ALL
SELECT * EXCLUDE (received_at) FROM newest_deliveries
