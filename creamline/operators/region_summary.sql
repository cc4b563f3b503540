-- uses: daily_centre_summary
SELECT region, zone,
       round((coalesce(sum(qty_ltr::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'), 0) / 30)::DECIMAL(38,10), 0)::DOUBLE AS mtd,
       round((coalesce(sum(qty_ltr::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'), 0) / 30)::DECIMAL(38,10), 0)::DOUBLE AS lymtd
FROM daily_centre_summary WHERE region IS NOT NULL GROUP BY region, zone
