-- uses: period_snapshot
WITH g AS (
  SELECT region, avg(yoy_growth_pct) AS mean, count(*) AS hpcs,
         count(*) FILTER (WHERE yoy_growth_pct < 0) AS declining, min(zone) AS zone
  FROM period_snapshot WHERE yoy_growth_pct IS NOT NULL AND lymtd > 0 GROUP BY region
),
a AS (SELECT 'alert' AS kind, row_number() OVER (ORDER BY mean, region) AS rk, * FROM g WHERE mean < -0.05),
b AS (SELECT 'growth' AS kind, row_number() OVER (ORDER BY mean DESC, region) AS rk, * FROM g WHERE mean > 0.25)
SELECT kind, rk::INT AS rank, region, zone, round(mean * 100, 1) AS avg_yoy, hpcs, declining
FROM (SELECT * FROM a WHERE rk <= 3 UNION ALL SELECT * FROM b WHERE rk <= 2)
