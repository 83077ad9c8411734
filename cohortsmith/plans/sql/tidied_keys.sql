-- Every key in the sources, by the column that it stands in, with its tidied form.
SELECT *, translate(
    trim(id, ' ' || chr(9) || chr(10) || chr(13)),
    'abcdefghijklmnopqrstuvwxyz-',
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ_'
) AS tidy
FROM (
    SELECT 'operated patients' AS side, raw_pt_id AS id FROM raw_procedures
    UNION ALL SELECT 'baselines', pt_ref_id FROM raw_patients
    UNION ALL SELECT 'operations', raw_proc_id FROM raw_procedures
    UNION ALL SELECT 'returns', case_ref_id FROM raw_readmissions
)
