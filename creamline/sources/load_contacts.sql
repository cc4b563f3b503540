SELECT line_no,
       CASE WHEN plant_code IS NULL THEN '' ELSE plant_code || '_' || hpc_code END AS hpc_plant_key,
       coalesce(hpr_name, '') AS hpr_name, coalesce(mobile_no, '') AS mobile_no
FROM contact_sheet WHERE hpc_code IS NOT NULL AND hpc_code <> ''
