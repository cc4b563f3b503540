-- uses: monthly_centre_summary, period_snapshot
WITH h AS (SELECT * FROM monthly_centre_summary
           WHERE yr * 100 + mth = (SELECT max(yr * 100 + mth) FROM monthly_centre_summary)),
g AS (SELECT s.region, avg(h.avg_fat) AS fat, min(s.zone) AS zone
      FROM h JOIN period_snapshot s USING (hpc_plant_key) GROUP BY s.region)
SELECT (row_number() OVER (ORDER BY fat, region))::INT AS rank, region, zone, round(fat, 3) AS fat
FROM g WHERE fat < 3.8 ORDER BY fat, region LIMIT 3
