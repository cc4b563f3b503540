-- uses: daily_centre_summary
-- Ten latest data days; a centre is in a day's snapshot when it has a daily
-- row from that day back three months (rolling rule) up to the day.
WITH d AS (SELECT DISTINCT proc_date AS snapshot_date FROM daily_centre_summary
           WHERE proc_date <= DATE '2025-06-30' ORDER BY 1 DESC LIMIT 10)
SELECT d.snapshot_date, count(DISTINCT s.hpc_plant_key) AS rows
FROM d JOIN daily_centre_summary s
  ON s.proc_date BETWEEN (date_trunc('month', d.snapshot_date) - INTERVAL 3 MONTH)::DATE
                         + (day(d.snapshot_date) - 1)::INTEGER AND d.snapshot_date
GROUP BY d.snapshot_date
