SELECT plant || '_' || hpc_code AS hpc_plant_key, date_trunc('hour', entered_at) AS window_start,
       count(*) AS rows, round(sum(qty_ltr::DECIMAL(18,3)), 2)::DOUBLE AS litres,
       count(*) FILTER (WHERE entered_at::DATE > mcs_date) AS late_rows
FROM deliveries GROUP BY ALL
