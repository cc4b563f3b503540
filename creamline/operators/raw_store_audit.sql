SELECT count(DISTINCT proc_date) AS days, min(proc_date) AS first_day, max(proc_date) AS last_day,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows
FROM landed_days
