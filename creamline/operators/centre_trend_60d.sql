-- uses: daily_centre_summary
SELECT hpc_plant_key, proc_date, sum(qty_ltr::DECIMAL(18,3))::DOUBLE AS qty_ltr,
       round((sum(total_fat_kg::DECIMAL(18,3))::DOUBLE * 100 / nullif(sum(qty_kg::DECIMAL(18,3))::DOUBLE, 0))::DECIMAL(38,10), 3) AS avg_fat,
       sum(farmer_count) AS farmers
FROM daily_centre_summary WHERE proc_date >= DATE '2025-06-30' - INTERVAL 60 DAY
GROUP BY hpc_plant_key, proc_date
