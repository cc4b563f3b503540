-- uses: period_snapshot, zone_summary, network_farmers
WITH s AS (
  SELECT max(snapshot_date) AS snapshot_date, sum(mtd) AS mtd, sum(lm) AS lm, sum(lmtd) AS lmtd,
         sum(lymtd) AS lymtd, sum(mtd_payout) AS payout, count(DISTINCT hpc_plant_key) AS total_hpcs,
         count(*) FILTER (WHERE mtd = 0) AS dark_hpcs,
         count(*) FILTER (WHERE yoy_growth_pct < -0.2 AND mtd > 0) AS critical_hpcs,
         count(*) FILTER (WHERE yoy_growth_pct >= -0.2 AND yoy_growth_pct < 0 AND mtd > 0) AS declining_hpcs,
         count(*) FILTER (WHERE yoy_growth_pct >= 0.3) AS star_hpcs,
         avg(mtd_avg_fat) FILTER (WHERE mtd_avg_fat > 0) AS fat, avg(mtd_rate) FILTER (WHERE mtd_rate > 0) AS rate
  FROM period_snapshot
),
z AS (SELECT sum(mtd) AS zm, sum(lymtd) AS zl FROM zone_summary)
SELECT snapshot_date, round_even(mtd, 0) AS mtd, round_even(lm, 0) AS lm, round_even(lmtd, 0) AS lmtd,
       round_even(lymtd, 0) AS lymtd,
       CASE WHEN zl <> 0 THEN round_even(((zm - zl) / zl * 100)::DECIMAL(38,10), 1) ELSE 0 END AS yoy_pct,
       CASE WHEN lmtd <> 0 THEN round_even(((mtd - lmtd) / lmtd * 100)::DECIMAL(38,10), 1) ELSE 0 END AS mom_pct,
       n.farmers AS total_farmers, n.lm_farmers, round_even(payout, 0) AS total_payout, total_hpcs,
       dark_hpcs, critical_hpcs, declining_hpcs, star_hpcs,
       coalesce(round_even(fat, 3), 0) AS avg_fat, coalesce(round_even(rate, 2), 0) AS avg_rate
FROM s, z, network_farmers n
