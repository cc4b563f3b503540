-- uses: monthly_centre_summary, monthly_farmer_summary, period_snapshot
-- Scorecard of the company and every zone, region and plant, by milk type.
WITH c AS (SELECT max(yr * 100 + mth) AS ym FROM monthly_centre_summary),
p AS (
  SELECT 'lm' AS period, (CASE WHEN ym % 100 = 1 THEN ym // 100 - 1 ELSE ym // 100 END)::INT AS yr,
         (CASE WHEN ym % 100 = 1 THEN 12 ELSE ym % 100 - 1 END)::INT AS mth FROM c
  UNION ALL SELECT 'ly', (ym // 100 - 1)::INT, (ym % 100)::INT FROM c
), members AS (
  SELECT DISTINCT hpc_plant_key, unnest([{'t': 'company', 'v': ''}, {'t': 'zone', 'v': zone}, {'t': 'region', 'v': region},
                                         {'t': 'plant', 'v': plant_code}]) AS s FROM period_snapshot
), asked AS (
  SELECT * FROM p, (SELECT DISTINCT s.t AS t, s.v AS v FROM members WHERE s.t = 'company' OR s.v <> '' UNION SELECT 'company', ''),
                (SELECT unnest(['all', 'Cow', 'Buffalo']) AS milk)
), h AS (
  SELECT a.period, a.t, a.v, a.milk, sum(total_qty_ltr::DECIMAL(18,3))::DOUBLE AS ltr, count(DISTINCT hpc_plant_key) AS hpcs,
         sum(avg_fat::DECIMAL(18,4) * total_qty_ltr::DECIMAL(18,3))::DOUBLE AS fatw,
         sum(avg_snf::DECIMAL(18,4) * total_qty_ltr::DECIMAL(18,3))::DOUBLE AS snfw,
         sum(total_net_price::DECIMAL(18,3))::DOUBLE AS net, sum(total_fat_kg::DECIMAL(18,3))::DOUBLE AS fatkg
  FROM asked a JOIN members m ON m.s.t = a.t AND m.s.v = a.v JOIN monthly_centre_summary c USING (hpc_plant_key, yr, mth)
  WHERE a.milk IN ('all', c.milk_type) GROUP BY ALL
), f AS (
  SELECT a.period, a.t, a.v, a.milk, count(DISTINCT farmer_code) AS farmers
  FROM asked a JOIN members m ON m.s.t = a.t AND m.s.v = a.v JOIN monthly_farmer_summary c USING (hpc_plant_key, yr, mth)
  WHERE a.milk IN ('all', c.milk_type) AND farmer_code_seq <> '9999' GROUP BY ALL
), j AS (
  SELECT a.*, coalesce(ltr, 0) AS l, greatest(coalesce(hpcs, 0), 1) AS n, coalesce(farmers, 0) AS fs, ltr, fatw, snfw, net, fatkg,
         day(last_day(make_date(yr, mth, 1))) AS days
  FROM asked a LEFT JOIN h USING (period, t, v, milk) LEFT JOIN f USING (period, t, v, milk)
)
SELECT period, t AS scope_type, v AS scope_value, milk AS milk_type, yr, mth,
       CASE WHEN fs > 0 THEN round_even((l / days / fs)::DECIMAL(38,10), 2) END AS farmer_productivity,
       round_even((l / days / n)::DECIMAL(38,10), 2) AS hpc_productivity, round_even((fs / n)::DECIMAL(38,10), 1) AS farmers_per_hpc,
       nullif(round_even((fatw / nullif(ltr, 0))::DECIMAL(38,10), 3), 0) AS fat,
       nullif(round_even((snfw / nullif(ltr, 0))::DECIMAL(38,10), 3), 0) AS snf,
       nullif(round_even((net / nullif(fatkg, 0))::DECIMAL(38,10), 2), 0) AS cost_per_fat_kg
FROM j
