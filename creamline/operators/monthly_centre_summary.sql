-- Monthly centre summary; the per-day and per-farmer figures are taken from
-- the rounded totals.
WITH m AS (
  SELECT year(proc_date)::INT AS yr, month(proc_date)::INT AS mth, hpc_plant_key, milk_type,
         max(hpc_code) AS hpc_code, max(plant_code) AS plant_code, max(hpc_name) AS hpc_name,
         max(plant_name) AS plant_name, max(area) AS area, max(region_code) AS region_code,
         max(region) AS region, max(zone) AS zone,
         day(last_day(min(proc_date)))::INT AS days_in_month,
         count(DISTINCT proc_date) AS active_days,
         count(DISTINCT farmer_code) AS farmer_count,
         round(sum(qty_ltr::DECIMAL(18,3)), 2) AS ltr,
         round(sum(qty_kg::DECIMAL(18,3)), 2)::DOUBLE AS total_qty_kg,
         round((sum(fat::DECIMAL(18,3) * qty_kg::DECIMAL(18,3))::DOUBLE
               / nullif(sum(qty_kg::DECIMAL(18,3))::DOUBLE, 0))::DECIMAL(38,10), 4) AS avg_fat,
         round((sum(snf::DECIMAL(18,3) * qty_kg::DECIMAL(18,3))::DOUBLE
               / nullif(sum(qty_kg::DECIMAL(18,3))::DOUBLE, 0))::DECIMAL(38,10), 4) AS avg_snf,
         round(sum(fat_kg::DECIMAL(18,3)), 3) AS fat_kg,
         round(sum(snf_kg::DECIMAL(18,3)), 3)::DOUBLE AS total_snf_kg,
         count(*) FILTER (WHERE fat < 3.5 OR snf < 8.0) AS dumping_incidents,
         round(sum(net_price::DECIMAL(18,3)), 2) AS net,
         round(sum(base_price::DECIMAL(18,3)), 2) AS base,
         round(sum(mcc_incentive::DECIMAL(18,3)), 2) AS mcc,
         round(sum(qty_incentive::DECIMAL(18,3)), 2) AS qty_inc,
         round(sum(bonus::DECIMAL(18,3)), 2) AS bonus,
         round(sum(dumping_amt::DECIMAL(18,3)), 2) AS dumping,
         coalesce(round(sum(qty_ltr::DECIMAL(18,3)) FILTER (WHERE shift = '1'), 2), 0)::DOUBLE AS morning_ltr,
         coalesce(round(sum(qty_ltr::DECIMAL(18,3)) FILTER (WHERE shift = '2'), 2), 0)::DOUBLE AS evening_ltr
  FROM conformed
  GROUP BY ALL
)
SELECT yr, mth, hpc_plant_key, milk_type, hpc_code, plant_code, hpc_name, plant_name, area,
       region_code, region, zone, days_in_month, active_days, farmer_count,
       ltr::DOUBLE AS total_qty_ltr, total_qty_kg, avg_fat, avg_snf, fat_kg::DOUBLE AS total_fat_kg,
       total_snf_kg, dumping_incidents, net::DOUBLE AS total_net_price,
       base::DOUBLE AS total_base_price, mcc::DOUBLE AS total_mcc_incentive,
       qty_inc::DOUBLE AS total_qty_incentive, bonus::DOUBLE AS total_bonus,
       dumping::DOUBLE AS total_dumping_amt, morning_ltr, evening_ltr,
       round((ltr::DOUBLE / days_in_month)::DECIMAL(38,10), 3) AS lpd,
       round((ltr::DOUBLE / nullif(days_in_month * farmer_count, 0))::DECIMAL(38,10), 3) AS lpd_per_farmer,
       round((net::DOUBLE / nullif(ltr::DOUBLE, 0))::DECIMAL(38,10), 4) AS avg_rate_per_ltr,
       round((net::DOUBLE / nullif(fat_kg::DOUBLE, 0))::DECIMAL(38,10), 4) AS avg_cost_per_fat_kg,
       round(((mcc + qty_inc + bonus)::DOUBLE / nullif(base::DOUBLE, 0) * 100)::DECIMAL(38,10), 2) AS incentive_pct
FROM m
