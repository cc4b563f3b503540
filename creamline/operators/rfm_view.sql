-- uses: farmer_rfm, period_snapshot
SELECT r.farmer_code, substr(r.farmer_name, 1, 40) AS farmer_name, r.hpc_plant_key, r.region, r.zone,
       s.plant_code, r.tier, r.milk_type,
       round(r.total_qty_ltr::DECIMAL(18,3), 0)::DOUBLE AS total_qty_ltr,
       round(r.total_payout::DECIMAL(18,3), 0)::DOUBLE AS total_payout, r.delivery_days,
       round(r.avg_fat::DECIMAL(18,4), 2)::DOUBLE AS avg_fat, round(r.lpd::DECIMAL(18,3), 1)::DOUBLE AS lpd,
       CASE WHEN r.avg_fat < 3.5 THEN 1 ELSE 0 END AS quality_risk
FROM farmer_rfm r JOIN period_snapshot s USING (hpc_plant_key)
WHERE r.farmer_name IS NOT NULL
  AND NOT contains(translate(r.farmer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'sample milk')
