-- The procedures without a baseline record.
SELECT * FROM named_procedures ANTI JOIN named_patients USING (patient_id)
