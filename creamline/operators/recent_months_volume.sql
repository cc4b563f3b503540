-- uses: daily_centre_summary
SELECT strftime(proc_date, '%Y-%m') AS ym, count(DISTINCT hpc_plant_key) AS hpcs,
       round((sum(qty_ltr::DECIMAL(18,3)) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS mn_ltr
FROM daily_centre_summary GROUP BY ym ORDER BY ym DESC LIMIT 4
