-- uses: daily_centre_summary, monthly_centre_summary, monthly_farmer_summary, quality_incidents
WITH m AS (SELECT DISTINCT year(proc_date)::INT AS yr, month(proc_date)::INT AS mth FROM conformed
           WHERE proc_date >= DATE '2025-01-01'),
t AS (SELECT 'daily_centre' AS table_name, year(proc_date)::INT AS yr, month(proc_date)::INT AS mth, count(*) AS n
      FROM daily_centre_summary GROUP BY ALL
      UNION ALL SELECT 'monthly_centre', yr, mth, count(*) FROM monthly_centre_summary GROUP BY ALL
      UNION ALL SELECT 'monthly_farmer', yr, mth, count(*) FROM monthly_farmer_summary GROUP BY ALL
      UNION ALL SELECT 'quality_incidents', year(proc_date)::INT, month(proc_date)::INT, count(*)
      FROM quality_incidents GROUP BY ALL),
names(table_name) AS (VALUES ('daily_centre'), ('monthly_centre'), ('monthly_farmer'), ('quality_incidents'))
SELECT names.table_name, m.yr, m.mth, coalesce(t.n, 0) AS rows
FROM m CROSS JOIN names LEFT JOIN t ON t.table_name = names.table_name AND t.yr = m.yr AND t.mth = m.mth
