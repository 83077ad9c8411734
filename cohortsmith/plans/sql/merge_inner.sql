-- Each procedure with each of its readmissions.
SELECT * FROM named_procedures JOIN named_readmissions USING (procedure_id)
