-- uses: period_snapshot
WITH s AS (SELECT * FROM period_snapshot WHERE yoy_growth_pct < -0.3 AND mtd > 0)
SELECT (row_number() OVER (ORDER BY yoy_growth_pct, hpc_plant_key))::INT AS rank, hpc_plant_key,
       hpc_name, region, zone, round((yoy_growth_pct * 100)::DECIMAL(18,4), 1)::DOUBLE AS yoy,
       (SELECT count(*) FROM s) AS severe_count
FROM s ORDER BY yoy_growth_pct, hpc_plant_key LIMIT 3
