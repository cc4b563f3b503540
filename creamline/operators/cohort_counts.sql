-- uses: monthly_farmer_summary
WITH a AS (SELECT * FROM monthly_farmer_summary WHERE delivery_days > 0),
r AS (SELECT * FROM a WHERE farmer_code_seq IS NOT NULL AND farmer_code_seq <> '9999')
SELECT DATE '2025-06-30' AS snapshot_date,
  (SELECT count(*) FROM r WHERE yr = 2025 AND mth = 6) AS active,
  (SELECT count(*) FROM r WHERE yr = 2025 AND mth = 5 AND NOT EXISTS (
      SELECT 1 FROM a WHERE a.yr = 2025 AND a.mth = 6 AND a.farmer_code = r.farmer_code
        AND a.hpc_plant_key = r.hpc_plant_key)) AS dormant,
  (SELECT count(*) FROM a x WHERE yr = 2025 AND mth = 4 AND NOT EXISTS (
      SELECT 1 FROM a WHERE ((a.yr = 2025 AND a.mth = 5) OR (a.yr = 2025 AND a.mth = 6))
        AND a.farmer_code = x.farmer_code AND a.hpc_plant_key = x.hpc_plant_key)) AS churned
