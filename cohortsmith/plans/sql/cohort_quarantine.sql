-- The rows that break the contract.
SELECT * EXCLUDE (failures) FROM judged_rows WHERE len(failures) > 0
