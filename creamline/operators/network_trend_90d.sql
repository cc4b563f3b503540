-- uses: daily_centre_summary
SELECT proc_date, zone, region, round(sum(qty_ltr::DECIMAL(18,3)), 0)::DOUBLE AS qty_ltr,
       sum(farmer_count) AS farmers, sum(total_fat_kg::DECIMAL(18,3))::DOUBLE AS fat_kg,
       sum(total_snf_kg::DECIMAL(18,3))::DOUBLE AS snf_kg, sum(qty_kg::DECIMAL(18,3))::DOUBLE AS qty_kg,
       sum(quality_incidents) AS incidents, sum(total_net_price::DECIMAL(18,3))::DOUBLE AS net_price
FROM daily_centre_summary WHERE proc_date >= DATE '2025-06-30' - INTERVAL 90 DAY
GROUP BY proc_date, zone, region
