-- uses: staff_scope, period_snapshot
SELECT DISTINCT u.user_id, s.hpc_plant_key
FROM staff_scope u, period_snapshot s
WHERE (u.scope_zone IS NULL OR s.zone = u.scope_zone)
  AND (u.scope_region IS NULL OR s.region = u.scope_region)
  AND (u.scope_plant IS NULL
       OR (coalesce(s.plant_code, '') <> '' AND s.plant_code = u.scope_plant)
       OR (coalesce(s.plant_code, '') = '' AND (s.hpc_plant_key = u.scope_plant
            OR starts_with(s.hpc_plant_key, u.scope_plant || '-')
            OR starts_with(s.hpc_plant_key, u.scope_plant || '_'))))
