-- uses: period_snapshot
WITH ctx AS (SELECT DISTINCT hpc_plant_key, zone, region, plant_code, m.milk_type AS ctx_milk
             FROM period_snapshot, (VALUES ('all'), ('Cow'), ('Buffalo')) m(milk_type)),
cand AS (
  SELECT c.hpc_plant_key, c.ctx_milk, t.metric_key, t.target_value, t.scope_type, t.milk_type,
         CASE t.scope_type WHEN 'plant' THEN 0 WHEN 'region' THEN 1 WHEN 'zone' THEN 2 ELSE 3 END AS sp,
         CASE WHEN t.milk_type = c.ctx_milk THEN 0 ELSE 1 END AS mp
  FROM ctx c JOIN targets t
    ON ((t.scope_type = 'plant' AND t.scope_value = c.plant_code)
        OR (t.scope_type = 'region' AND t.scope_value = c.region)
        OR (t.scope_type = 'zone' AND t.scope_value = c.zone)
        OR (t.scope_type = 'company' AND t.scope_value = ''))
   AND (t.milk_type = c.ctx_milk OR t.milk_type = 'all')
)
SELECT hpc_plant_key, ctx_milk AS milk_type, metric_key, target_value, scope_type AS source_scope,
       milk_type AS source_milk
FROM cand QUALIFY row_number() OVER (PARTITION BY hpc_plant_key, ctx_milk, metric_key ORDER BY sp, mp) = 1
