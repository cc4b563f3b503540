-- uses: monthly_farmer_summary
WITH a AS (
  SELECT DISTINCT farmer_code, hpc_plant_key, yr * 12 + mth - 1 AS m FROM monthly_farmer_summary
  WHERE delivery_days > 0 AND farmer_code_seq IS NOT NULL AND farmer_code_seq <> '9999'
),
bounds AS (SELECT min(yr * 12 + mth - 1) AS lo, max(yr * 12 + mth - 1) AS hi FROM monthly_farmer_summary),
pairs AS (SELECT DISTINCT farmer_code, hpc_plant_key FROM a),
grid AS (SELECT p.farmer_code, p.hpc_plant_key, g.m FROM pairs p, bounds, range(bounds.lo, bounds.hi + 1) AS g(m)),
s AS (
  SELECT g.*,
    EXISTS (SELECT 1 FROM a WHERE a.farmer_code IS NOT DISTINCT FROM g.farmer_code AND a.hpc_plant_key IS NOT DISTINCT FROM g.hpc_plant_key AND a.m = g.m) AS a0,
    EXISTS (SELECT 1 FROM a WHERE a.farmer_code IS NOT DISTINCT FROM g.farmer_code AND a.hpc_plant_key IS NOT DISTINCT FROM g.hpc_plant_key AND a.m = g.m - 1) AS a1,
    EXISTS (SELECT 1 FROM a WHERE a.farmer_code IS NOT DISTINCT FROM g.farmer_code AND a.hpc_plant_key IS NOT DISTINCT FROM g.hpc_plant_key AND a.m = g.m - 2) AS a2,
    (SELECT count(*) FROM a WHERE a.farmer_code IS NOT DISTINCT FROM g.farmer_code AND a.hpc_plant_key IS NOT DISTINCT FROM g.hpc_plant_key AND a.m <= g.m) AS months_active
  FROM grid g
)
SELECT (m // 12)::INT AS yr, (m % 12 + 1)::INT AS mth, farmer_code, hpc_plant_key,
       CASE WHEN a0 AND a1 THEN 'retained' WHEN a0 AND months_active > 1 THEN 'returned'
            WHEN a0 THEN 'new' WHEN a1 THEN 'dormant' WHEN a2 THEN 'churned' END AS status,
       months_active
FROM s
WHERE a0 OR a1 OR a2
