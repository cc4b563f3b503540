-- uses: load_contacts
WITH e AS (
  SELECT hpc_plant_key,
         coalesce(regexp_replace(hpr_name, '^\s+|\s+$', '', 'g'), '') AS hpr_name,
         coalesce(regexp_replace(mobile_no, '^\s+|\s+$', '', 'g'), '') AS mobile_no,
         'edit' AS source
  FROM contact_edits QUALIFY row_number() OVER (PARTITION BY hpc_plant_key ORDER BY edit_id DESC) = 1
),
s AS (
  SELECT hpc_plant_key, hpr_name, mobile_no, 'sheet' AS source FROM load_contacts
  QUALIFY row_number() OVER (PARTITION BY hpc_plant_key ORDER BY line_no DESC) = 1
)
SELECT * FROM e
UNION ALL
SELECT * FROM s WHERE hpc_plant_key NOT IN (SELECT hpc_plant_key FROM e)
