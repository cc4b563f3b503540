-- uses: monthly_farmer_summary, period_snapshot, rfm_thresholds
WITH a AS (SELECT * FROM monthly_farmer_summary WHERE delivery_days > 0),
b AS (SELECT f.*, s.plant_code AS s_plant, s.region AS s_region, s.zone AS s_zone
      FROM a f JOIN period_snapshot s USING (hpc_plant_key)
      WHERE f.farmer_code_seq IS NOT NULL AND f.farmer_code_seq <> '9999'),
rows AS (
  SELECT b.farmer_code, b.farmer_name, b.hpc_plant_key, b.region, b.zone, b.s_plant AS plant_code,
         b.milk_type, 3 AS r_score,
         CASE WHEN delivery_days >= t.f_high THEN 3 WHEN delivery_days >= t.f_low THEN 2 ELSE 1 END AS f_score,
         CASE WHEN total_net_price >= t.m_high THEN 3 WHEN total_net_price >= t.m_low THEN 2 ELSE 1 END AS m_score,
         total_qty_ltr, total_net_price AS total_payout, delivery_days, avg_fat, lpd
  FROM b, rfm_thresholds t WHERE yr = 2025 AND mth = 6
  UNION ALL
  SELECT farmer_code, farmer_name, hpc_plant_key, s_region, s_zone, s_plant, milk_type, 2, 1, 1,
         total_qty_ltr, total_net_price, delivery_days, avg_fat, lpd
  FROM b WHERE yr = 2025 AND mth = 5 AND NOT EXISTS (
    SELECT 1 FROM a WHERE a.yr = 2025 AND a.mth = 6 AND a.farmer_code = b.farmer_code
      AND a.hpc_plant_key = b.hpc_plant_key)
  UNION ALL
  SELECT farmer_code, farmer_name, hpc_plant_key, s_region, s_zone, s_plant, milk_type, 1, 1, 1,
         total_qty_ltr, total_net_price, delivery_days, avg_fat, lpd
  FROM b WHERE yr = 2025 AND mth = 4 AND NOT EXISTS (
    SELECT 1 FROM a WHERE a.yr = 2025 AND a.mth IN (5, 6) AND a.farmer_code = b.farmer_code
      AND a.hpc_plant_key = b.hpc_plant_key)
)
SELECT DATE '2025-06-30' AS snapshot_date, farmer_code, farmer_name, hpc_plant_key, region, zone,
       plant_code, milk_type, r_score, f_score, m_score, r_score + f_score + m_score AS rfm_score,
       CASE WHEN r_score = 3 AND f_score = 3 AND m_score >= 2 THEN 'Champion'
            WHEN r_score = 3 AND f_score >= 2 THEN 'Loyal'
            WHEN r_score = 3 THEN 'At Risk'
            WHEN r_score = 2 THEN 'Dormant' ELSE 'Churned' END AS tier,
       total_qty_ltr, total_payout, delivery_days, avg_fat, lpd
FROM rows
