-- uses: daily_centre_summary, quality_incidents, monthly_centre_summary, monthly_farmer_summary
SELECT 'daily_centre' AS table_name, DATE '2023-07-01' AS cutoff,
       count(*) FILTER (WHERE proc_date < DATE '2023-07-01') AS removed,
       count(*) FILTER (WHERE proc_date >= DATE '2023-07-01') AS kept FROM daily_centre_summary
UNION ALL
SELECT 'quality_incidents', DATE '2024-06-30', count(*) FILTER (WHERE proc_date < DATE '2024-06-30'),
       count(*) FILTER (WHERE proc_date >= DATE '2024-06-30') FROM quality_incidents
UNION ALL
SELECT 'monthly_centre', DATE '2022-07-01', count(*) FILTER (WHERE yr * 100 + mth < 202207),
       count(*) FILTER (WHERE yr * 100 + mth >= 202207) FROM monthly_centre_summary
UNION ALL
SELECT 'monthly_farmer', DATE '2023-07-01', count(*) FILTER (WHERE yr * 100 + mth < 202307),
       count(*) FILTER (WHERE yr * 100 + mth >= 202307) FROM monthly_farmer_summary
