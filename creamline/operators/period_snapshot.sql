-- uses: daily_centre_summary
-- Period snapshot as of 2025-06-30 over the daily centre summary.
WITH b AS (
  SELECT a, day(a) AS d, m0, lm0, (m0 - 1)::DATE AS lm_end, day(m0 - 1) AS lm_days,
         lm0 + (day(a) - 1)::INTEGER AS lmtd_end, ly0,
         ly0 + (least(day(a), day(last_day(ly0))) - 1)::INTEGER AS lymtd_end,
         last_day(ly0) AS lysm_end, day(last_day(ly0)) AS ly_days,
         (m0 - INTERVAL 3 MONTH)::DATE + (day(a) - 1)::INTEGER AS look0
  FROM (SELECT a, date_trunc('month', a)::DATE AS m0,
               (date_trunc('month', a) - INTERVAL 1 MONTH)::DATE AS lm0,
               (date_trunc('month', a) - INTERVAL 12 MONTH)::DATE AS ly0
        FROM (SELECT DATE '2025-06-30' AS a))
),
latest AS (
  SELECT s.* FROM daily_centre_summary s, b
  WHERE s.proc_date BETWEEN b.look0 AND b.a
  QUALIFY row_number() OVER (PARTITION BY hpc_plant_key
                             ORDER BY proc_date DESC, shift DESC NULLS LAST,
                                      milk_type DESC NULLS LAST) = 1
),
agg AS (
  SELECT s.hpc_plant_key,
    sum(qty_ltr::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN m0 AND a) AS mtd_l,
    sum(qty_ltr::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN lm0 AND lm_end) AS lm_l,
    sum(qty_ltr::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN lm0 AND lmtd_end) AS lmtd_l,
    sum(qty_ltr::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN ly0 AND lymtd_end) AS lymtd_l,
    sum(qty_ltr::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN ly0 AND lysm_end) AS lysm_l,
    sum(farmer_count) FILTER (WHERE proc_date BETWEEN m0 AND a) AS mtd_f,
    sum(farmer_count) FILTER (WHERE proc_date BETWEEN lm0 AND lm_end) AS lm_f,
    sum(farmer_count) FILTER (WHERE proc_date BETWEEN lm0 AND lmtd_end) AS lmtd_f,
    sum(farmer_count) FILTER (WHERE proc_date BETWEEN ly0 AND lymtd_end) AS lymtd_f,
    sum(total_fat_kg::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN m0 AND a) AS mtd_fat,
    sum(qty_kg::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN m0 AND a) AS mtd_kg,
    sum(total_fat_kg::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN ly0 AND lymtd_end) AS ly_fat,
    sum(qty_kg::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN ly0 AND lymtd_end) AS ly_kg,
    sum(total_net_price::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN m0 AND a) AS mtd_net,
    sum(total_net_price::DECIMAL(18,3)) FILTER (WHERE proc_date BETWEEN lm0 AND lm_end) AS lm_net
  FROM daily_centre_summary s, b
  GROUP BY s.hpc_plant_key
),
v AS (
  SELECT b.a AS snapshot_date, l.hpc_plant_key, l.hpc_code, l.plant_code, l.hpc_name, l.plant_name,
         l.area, l.region_code, l.region, l.zone,
         coalesce(mtd_l, 0)::DOUBLE / b.d AS mtd,
         coalesce(lm_l, 0)::DOUBLE / b.lm_days AS lm,
         coalesce(lmtd_l, 0)::DOUBLE / b.d AS lmtd,
         coalesce(lymtd_l, 0)::DOUBLE / b.d AS lymtd,
         coalesce(lysm_l, 0)::DOUBLE / b.ly_days AS lysm,
         coalesce(mtd_f, 0)::DOUBLE / b.d AS mtd_farmers,
         coalesce(lm_f, 0)::DOUBLE / b.lm_days AS lm_farmers,
         coalesce(lmtd_f, 0)::DOUBLE / b.d AS lmtd_farmers,
         coalesce(lymtd_f, 0)::DOUBLE / b.d AS lymtd_farmers,
         round((mtd_fat::DOUBLE / nullif(mtd_kg::DOUBLE, 0) * 100)::DECIMAL(38,10), 3) AS mtd_avg_fat,
         round((ly_fat::DOUBLE / nullif(ly_kg::DOUBLE, 0) * 100)::DECIMAL(38,10), 3) AS lymtd_avg_fat,
         mtd_net::DOUBLE AS mtd_payout,
         mtd_net::DOUBLE / nullif(mtd_l::DOUBLE, 0) AS mtd_rate,
         lm_net::DOUBLE / nullif(lm_l::DOUBLE, 0) AS lm_rate
  FROM latest l CROSS JOIN b LEFT JOIN agg USING (hpc_plant_key)
)
SELECT *, mtd - lymtd AS yoy_lpd_diff, mtd - lmtd AS mom_lpd_diff,
       CASE WHEN lymtd > 0 THEN round(((mtd - lymtd) / lymtd)::DECIMAL(38,10), 4) END AS yoy_growth_pct,
       CASE WHEN lmtd > 0 THEN round(((mtd - lmtd) / lmtd)::DECIMAL(38,10), 4) END AS mom_growth_pct,
       mtd_farmers - lymtd_farmers AS yoy_farmer_diff,
       CASE WHEN lymtd_farmers > 0 THEN round(((mtd_farmers - lymtd_farmers) / lymtd_farmers)::DECIMAL(38,10), 4) END AS yoy_farmer_pct
FROM v
