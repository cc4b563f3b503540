-- uses: staff_scope, centre_list, monthly_centre_view, network_trend_90d, incident_summary, farmer_health_view, rfm_view, zone_summary, region_summary, period_snapshot, region_yoy_ranking, low_fat_regions, dark_centres, worst_yoy_centres, low_attendance_farmers
-- Rows of each dashboard result set that a user may see. "levels" says which levels a set has: z, r and p.
WITH sets AS (
  SELECT 'hpc_list' AS result_set, 'zrp' AS levels, zone, region, plant_code, hpc_plant_key FROM centre_list
  UNION ALL SELECT 'monthly_hpc', 'zrp', zone, region, plant_code, hpc_plant_key FROM monthly_centre_view
  UNION ALL SELECT 'quality_incidents', 'zrp', zone, region, plant_code, hpc_plant_key FROM incident_summary
  UNION ALL SELECT 'farmer_health', 'zrp', zone, region, plant_code, hpc_plant_key FROM farmer_health_view
  UNION ALL SELECT 'farmer_rfm', 'zrp', zone, region, plant_code, hpc_plant_key FROM rfm_view
  UNION ALL SELECT 'daily', 'zr', zone, region, NULL, NULL FROM network_trend_90d
  UNION ALL SELECT 'region_summary', 'zr', zone, region, NULL, NULL FROM region_summary
  UNION ALL SELECT 'zone_summary', 'z', zone, NULL, NULL, NULL FROM zone_summary
), users AS (SELECT * FROM staff_scope WHERE role <> 'admin'
), in_plant AS (
  SELECT user_id, s.*, scope_plant IS NULL
         OR CASE WHEN coalesce(plant_code, '') <> '' THEN plant_code = scope_plant
                 ELSE hpc_plant_key = scope_plant OR starts_with(hpc_plant_key, scope_plant || '-')
                      OR starts_with(hpc_plant_key, scope_plant || '_') END AS plant_fits,
         scope_zone IS NULL OR zone = scope_zone AS zone_fits, scope_region IS NULL OR region = scope_region AS region_fits
  FROM users, (SELECT * FROM sets UNION ALL SELECT 'centres', 'zrp', zone, region, plant_code, hpc_plant_key FROM period_snapshot) s
), seen AS (
  SELECT * FROM in_plant WHERE zone_fits AND (levels = 'z' OR region_fits) AND (levels <> 'zrp' OR plant_fits)
), menus AS (
  SELECT DISTINCT user_id, unnest([{'kind': 'zone', 'code': s.zone, 'name': NULL}, {'kind': 'region', 'code': s.region, 'name': NULL},
                                   {'kind': 'plant', 'code': s.plant_code, 'name': c.plant_name}]) AS entry
  FROM seen s JOIN period_snapshot c USING (hpc_plant_key) WHERE result_set = 'centres'
), alerts AS (
  SELECT zone, region FROM region_yoy_ranking UNION ALL SELECT zone, region FROM low_fat_regions
  UNION ALL SELECT NULL, NULL WHERE EXISTS (FROM dark_centres)
  UNION ALL SELECT NULL, NULL WHERE EXISTS (FROM worst_yoy_centres)
  UNION ALL SELECT NULL, NULL FROM low_attendance_farmers WHERE alert = 1
), counted AS (
  SELECT user_id, result_set, count(*) AS rows FROM seen WHERE result_set <> 'centres' GROUP BY ALL
  UNION ALL SELECT user_id, 'filters', count(*) FROM menus WHERE entry.code IS NOT NULL GROUP BY ALL
  UNION ALL SELECT user_id, 'snapshot', 1 FROM users
  UNION ALL SELECT user_id, 'insights', count(*) FROM users, alerts
            WHERE (coalesce(zone, '') = '' OR scope_zone IS NULL OR zone = scope_zone)
              AND (coalesce(region, '') = '' OR scope_region IS NULL OR region = scope_region) GROUP BY ALL
), names AS (SELECT DISTINCT result_set FROM sets UNION ALL SELECT unnest(['filters', 'snapshot', 'insights'])
)
SELECT user_id, result_set, coalesce(rows, 0)::BIGINT AS rows
FROM (SELECT user_id, result_set FROM users, names) LEFT JOIN counted USING (user_id, result_set)
