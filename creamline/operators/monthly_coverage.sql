-- uses: daily_centre_summary
SELECT strftime(proc_date, '%Y-%m') AS ym, count(DISTINCT proc_date) AS days, count(*) AS rows
FROM daily_centre_summary GROUP BY ym ORDER BY ym DESC LIMIT 6
