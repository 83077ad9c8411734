-- The procedures that have a readmission record.
SELECT * FROM named_procedures SEMI JOIN named_readmissions USING (procedure_id)
