-- uses: centre_list, monthly_centre_view
WITH c AS (
  SELECT zone, sum(mtd::DECIMAL(18,1)) AS mtd, sum(lm::DECIMAL(18,1)) AS lm,
         sum(lmtd::DECIMAL(18,1)) AS lmtd, sum(lymtd::DECIMAL(18,1)) AS lymtd,
         sum(mtd_farmers) AS tf, sum(lm_farmers) AS lf, count(DISTINCT hpc_plant_key) AS total_hpcs,
         count(DISTINCT hpc_plant_key) FILTER (WHERE mtd = 0) AS dark_hpcs,
         count(DISTINCT hpc_plant_key) FILTER (WHERE coalesce(yoy_growth_pct, 0) >= 0.3 AND mtd <> 0) AS star_hpcs,
         count(DISTINCT hpc_plant_key) FILTER (WHERE coalesce(yoy_growth_pct, 0) < -0.2 AND mtd <> 0) AS critical_hpcs,
         count(DISTINCT hpc_plant_key) FILTER (WHERE coalesce(yoy_growth_pct, 0) >= -0.2
                                                 AND coalesce(yoy_growth_pct, 0) < 0 AND mtd <> 0) AS declining_hpcs
  FROM centre_list GROUP BY zone
),
v AS (SELECT zone, sum(total_net_price::DECIMAL(18,2)) AS pay FROM monthly_centre_view GROUP BY zone)
SELECT c.zone, round_even(mtd, 0)::DOUBLE AS mtd, round_even(lm, 0)::DOUBLE AS lm,
       round_even(lmtd, 0)::DOUBLE AS lmtd, round_even(lymtd, 0)::DOUBLE AS lymtd,
       CASE WHEN lymtd <> 0 THEN round_even(((mtd - lymtd) / lymtd * 100)::DECIMAL(38,10), 1) ELSE 0 END::DOUBLE AS yoy_pct,
       CASE WHEN lmtd <> 0 THEN round_even(((mtd - lmtd) / lmtd * 100)::DECIMAL(38,10), 1) ELSE 0 END::DOUBLE AS mom_pct,
       tf::BIGINT AS total_farmers, trunc(lf)::BIGINT AS lm_farmers,
       coalesce(round_even(pay, 0), 0)::DOUBLE AS total_payout, total_hpcs, dark_hpcs, star_hpcs,
       critical_hpcs, declining_hpcs
FROM c LEFT JOIN v ON c.zone IS NOT DISTINCT FROM v.zone
