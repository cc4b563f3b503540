-- uses: monthly_centre_summary, monthly_farmer_summary, period_snapshot
WITH c AS (SELECT max(yr * 100 + mth) AS ym FROM monthly_centre_summary),
p AS (
  SELECT 'lm' AS period, CASE WHEN ym % 100 = 1 THEN ym // 100 - 1 ELSE ym // 100 END AS yr,
         CASE WHEN ym % 100 = 1 THEN 12 ELSE ym % 100 - 1 END AS mth FROM c
  UNION ALL SELECT 'ly', ym // 100 - 1, ym % 100 FROM c
),
k AS (SELECT DISTINCT hpc_plant_key FROM period_snapshot),
h AS (SELECT yr, mth, sum(total_qty_ltr::DECIMAL(18,3))::DOUBLE AS ltr, count(DISTINCT hpc_plant_key) AS hpcs,
             sum(avg_fat::DECIMAL(18,4) * total_qty_ltr::DECIMAL(18,3))::DOUBLE AS fatw,
             sum(avg_snf::DECIMAL(18,4) * total_qty_ltr::DECIMAL(18,3))::DOUBLE AS snfw,
             sum(total_net_price::DECIMAL(18,3))::DOUBLE AS net, sum(total_fat_kg::DECIMAL(18,3))::DOUBLE AS fatkg
      FROM monthly_centre_summary JOIN k USING (hpc_plant_key) GROUP BY yr, mth),
f AS (SELECT yr, mth, count(DISTINCT farmer_code) AS farmers FROM monthly_farmer_summary JOIN k USING (hpc_plant_key)
      WHERE farmer_code_seq IS NOT NULL AND farmer_code_seq <> '9999' GROUP BY yr, mth),
j AS (SELECT p.period, p.yr::INT AS yr, p.mth::INT AS mth, coalesce(h.ltr, 0) AS ltr,
             CASE WHEN coalesce(h.hpcs, 0) = 0 THEN 1 ELSE h.hpcs END AS hpcs, coalesce(f.farmers, 0) AS farmers,
             h.fatw, h.snfw, h.net, h.fatkg, h.ltr AS ltr_raw,
             day(last_day(make_date(p.yr::INT, p.mth::INT, 1))) AS days
      FROM p LEFT JOIN h USING (yr, mth) LEFT JOIN f USING (yr, mth))
SELECT period, yr, mth,
       CASE WHEN farmers > 0 THEN round_even((ltr / days / farmers)::DECIMAL(38,10), 2) END AS farmer_productivity,
       round_even((ltr / days / hpcs)::DECIMAL(38,10), 2) AS hpc_productivity,
       round_even((farmers / hpcs)::DECIMAL(38,10), 1) AS farmers_per_hpc,
       nullif(round_even((fatw / nullif(ltr_raw, 0))::DECIMAL(38,10), 3), 0) AS fat,
       nullif(round_even((snfw / nullif(ltr_raw, 0))::DECIMAL(38,10), 3), 0) AS snf,
       nullif(round_even((net / nullif(fatkg, 0))::DECIMAL(38,10), 2), 0) AS cost_per_fat_kg
FROM j
