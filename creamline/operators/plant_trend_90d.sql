-- uses: daily_centre_summary
SELECT proc_date, sum(qty_ltr::DECIMAL(18,3))::DOUBLE AS qty_ltr, sum(farmer_count) AS farmers
FROM daily_centre_summary WHERE proc_date >= DATE '2025-06-30' - INTERVAL 90 DAY
GROUP BY proc_date
