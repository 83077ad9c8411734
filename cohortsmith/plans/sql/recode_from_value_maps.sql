-- Joint types and regions from the mapping table.
SELECT
    raw_proc_id AS procedure_id,
    coalesce(joints.mapped_label, joint_cd::VARCHAR) AS joint_type,
    coalesce(regions.mapped_label, hosp_code) AS region_or_code,
    regions.mapped_label AS region
FROM raw_procedures
LEFT JOIN value_maps AS joints
    ON joints.source_column = 'joint_type_raw' AND joints.raw_code = joint_cd::VARCHAR
LEFT JOIN value_maps AS regions
    ON regions.source_column = 'hospital_id' AND regions.raw_code = hosp_code
