SELECT DISTINCT 'zone' AS kind, zone, NULL::VARCHAR AS region, NULL::VARCHAR AS plant_code FROM conformed WHERE zone IS NOT NULL
UNION ALL
SELECT 'region', min(zone), region, NULL FROM conformed WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'plant', z.zone, r.region, r.plant_code
FROM (SELECT plant_code, min(region) AS region FROM conformed WHERE plant_code IS NOT NULL GROUP BY plant_code) r
LEFT JOIN LATERAL (SELECT min(zone) AS zone FROM conformed c
                   WHERE c.plant_code = r.plant_code AND c.region IS NOT DISTINCT FROM r.region) z ON true
