-- uses: staff_scope, centre_list, monthly_centre_view
WITH seen AS (
  SELECT u.user_id, c.*
  FROM staff_scope u, centre_list c
  WHERE (u.scope_zone IS NULL OR c.zone = u.scope_zone)
    AND (u.scope_region IS NULL OR c.region = u.scope_region)
    AND (u.scope_plant IS NULL
         OR (coalesce(c.plant_code, '') <> '' AND c.plant_code = u.scope_plant)
         OR (coalesce(c.plant_code, '') = '' AND (c.hpc_plant_key = u.scope_plant
              OR starts_with(c.hpc_plant_key, u.scope_plant || '-')
              OR starts_with(c.hpc_plant_key, u.scope_plant || '_'))))
),
k AS (
  SELECT user_id, sum(mtd::DECIMAL(18,1)) AS mtd, sum(lm::DECIMAL(18,1)) AS lm,
         sum(lmtd::DECIMAL(18,1)) AS lmtd, sum(lymtd::DECIMAL(18,1)) AS lymtd,
         sum(mtd_farmers) AS tf, sum(lm_farmers) AS lf, count(DISTINCT hpc_plant_key) AS total_hpcs,
         count(DISTINCT hpc_plant_key) FILTER (WHERE mtd = 0) AS dark_hpcs,
         count(DISTINCT hpc_plant_key) FILTER (WHERE coalesce(yoy_growth_pct, 0) >= 0.3 AND mtd <> 0) AS star_hpcs,
         count(DISTINCT hpc_plant_key) FILTER (WHERE coalesce(yoy_growth_pct, 0) < -0.2 AND mtd <> 0) AS critical_hpcs,
         count(DISTINCT hpc_plant_key) FILTER (WHERE coalesce(yoy_growth_pct, 0) >= -0.2
                                                 AND coalesce(yoy_growth_pct, 0) < 0 AND mtd <> 0) AS declining_hpcs
  FROM seen GROUP BY user_id
),
pay AS (SELECT s.user_id, sum(v.total_net_price::DECIMAL(18,2)) AS pay
        FROM (SELECT DISTINCT user_id, hpc_plant_key FROM seen) s
        JOIN monthly_centre_view v USING (hpc_plant_key) GROUP BY s.user_id)
SELECT u.user_id, u.role, u.scope_zone, u.scope_region, u.scope_plant,
       coalesce(round_even(mtd, 0), 0)::DOUBLE AS mtd, coalesce(round_even(lm, 0), 0)::DOUBLE AS lm,
       coalesce(round_even(lmtd, 0), 0)::DOUBLE AS lmtd, coalesce(round_even(lymtd, 0), 0)::DOUBLE AS lymtd,
       coalesce(CASE WHEN lymtd <> 0 THEN round_even(((mtd - lymtd) / lymtd * 100)::DECIMAL(38,10), 1) ELSE 0 END, 0)::DOUBLE AS yoy_pct,
       coalesce(CASE WHEN lmtd <> 0 THEN round_even(((mtd - lmtd) / lmtd * 100)::DECIMAL(38,10), 1) ELSE 0 END, 0)::DOUBLE AS mom_pct,
       coalesce(tf, 0)::BIGINT AS total_farmers, coalesce(trunc(lf), 0)::BIGINT AS lm_farmers,
       coalesce(round_even(pay, 0), 0)::DOUBLE AS total_payout, coalesce(total_hpcs, 0) AS total_hpcs,
       coalesce(dark_hpcs, 0) AS dark_hpcs, coalesce(star_hpcs, 0) AS star_hpcs,
       coalesce(critical_hpcs, 0) AS critical_hpcs, coalesce(declining_hpcs, 0) AS declining_hpcs
FROM staff_scope u LEFT JOIN k USING (user_id) LEFT JOIN pay USING (user_id)
