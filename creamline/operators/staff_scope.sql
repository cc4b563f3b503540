SELECT user_id, role,
       CASE WHEN role IN ('zh', 'rh', 'plant') THEN nullif(scope_zone, '') END AS scope_zone,
       CASE WHEN role IN ('rh', 'plant') THEN nullif(scope_region, '') END AS scope_region,
       CASE WHEN role = 'plant' THEN nullif(scope_plant, '') END AS scope_plant
FROM staff WHERE is_active = 1
