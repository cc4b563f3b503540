SELECT year(proc_date)::INT AS yr, month(proc_date)::INT AS mth, count(DISTINCT proc_date) AS days,
       count(*) AS rows
FROM conformed WHERE year(proc_date) * 100 + month(proc_date) >= 202407
GROUP BY ALL
