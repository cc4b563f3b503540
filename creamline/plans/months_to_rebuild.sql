-- uses: missing_source_dates
WITH d AS (SELECT DISTINCT proc_date FROM conformed WHERE proc_date IN (SELECT proc_date FROM missing_source_dates))
SELECT year(proc_date)::INT AS yr, month(proc_date)::INT AS mth, count(*) AS days_loaded,
       min(proc_date) AS first_day, max(proc_date) AS last_day
FROM d GROUP BY ALL
