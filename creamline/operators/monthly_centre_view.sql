-- uses: monthly_centre_summary, period_snapshot
WITH h AS (SELECT * FROM monthly_centre_summary
           WHERE yr * 100 + mth = (SELECT max(yr * 100 + mth) FROM monthly_centre_summary))
SELECT h.hpc_plant_key, h.milk_type, s.zone, s.region, s.plant_code,
       round(h.total_qty_ltr::DECIMAL(18,3), 0)::DOUBLE AS total_qty_ltr,
       round(h.avg_fat::DECIMAL(18,4), 3)::DOUBLE AS avg_fat,
       round(h.avg_snf::DECIMAL(18,4), 3)::DOUBLE AS avg_snf, h.dumping_incidents,
       round(h.total_mcc_incentive::DECIMAL(18,3), 0)::DOUBLE AS total_mcc_incentive,
       round(h.total_qty_incentive::DECIMAL(18,3), 0)::DOUBLE AS total_qty_incentive,
       round(h.total_bonus::DECIMAL(18,3), 0)::DOUBLE AS total_bonus,
       round(h.total_net_price::DECIMAL(18,3), 0)::DOUBLE AS total_net_price,
       round(h.incentive_pct::DECIMAL(18,4), 2)::DOUBLE AS incentive_pct,
       round(h.avg_cost_per_fat_kg::DECIMAL(18,4), 2)::DOUBLE AS avg_cost_per_fat_kg,
       round(h.total_fat_kg::DECIMAL(18,3), 3)::DOUBLE AS total_fat_kg,
       round(h.avg_rate_per_ltr::DECIMAL(18,4), 2)::DOUBLE AS avg_rate_per_ltr,
       h.morning_ltr, h.evening_ltr
FROM h JOIN period_snapshot s USING (hpc_plant_key)
