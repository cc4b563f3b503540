SELECT proc_date, file_name, row_count FROM landed_days
WHERE proc_date < date_trunc('month', DATE '2025-06-30' - INTERVAL 45 DAY)::DATE
