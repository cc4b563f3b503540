SELECT mcs_date AS proc_date, count(*) AS source_rows FROM deliveries
WHERE mcs_date BETWEEN (DATE '2025-06-30' - INTERVAL 15 MONTH)::DATE AND DATE '2025-06-30'
GROUP BY mcs_date
