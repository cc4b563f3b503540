-- Monthly farmer summary: one row per farmer and month, listed under the
-- greatest centre key the farmer delivered to.
WITH m AS (
  SELECT year(proc_date)::INT AS yr, month(proc_date)::INT AS mth, farmer_code,
         max(farmer_code_seq) AS farmer_code_seq, max(farmer_name) AS farmer_name,
         max(hpc_plant_key) AS hpc_plant_key, max(hpc_code) AS hpc_code,
         max(plant_code) AS plant_code, max(region) AS region, max(zone) AS zone,
         max(milk_type) AS milk_type, day(last_day(min(proc_date)))::INT AS days_in_month,
         count(DISTINCT proc_date) AS delivery_days,
         sum(qty_ltr::DECIMAL(18,3)) AS ltr,
         round((sum(fat::DECIMAL(18,3) * qty_kg::DECIMAL(18,3))::DOUBLE
               / nullif(sum(qty_kg::DECIMAL(18,3))::DOUBLE, 0))::DECIMAL(38,10), 4) AS avg_fat,
         round((sum(snf::DECIMAL(18,3) * qty_kg::DECIMAL(18,3))::DOUBLE
               / nullif(sum(qty_kg::DECIMAL(18,3))::DOUBLE, 0))::DECIMAL(38,10), 4) AS avg_snf,
         round(sum(fat_kg::DECIMAL(18,3)), 3)::DOUBLE AS total_fat_kg,
         sum(net_price::DECIMAL(18,3)) AS net,
         count(*) FILTER (WHERE fat < 3.5 OR snf < 8.0) AS dumping_incidents
  FROM conformed
  GROUP BY ALL
)
SELECT yr, mth, farmer_code, farmer_code_seq, farmer_name, hpc_plant_key, hpc_code, plant_code,
       region, zone, milk_type, days_in_month, delivery_days,
       round(ltr, 2)::DOUBLE AS total_qty_ltr, avg_fat, avg_snf, total_fat_kg,
       round(net, 2)::DOUBLE AS total_net_price,
       round((net::DOUBLE / nullif(ltr::DOUBLE, 0))::DECIMAL(38,10), 4) AS avg_rate_per_ltr,
       dumping_incidents,
       round((round(ltr, 2)::DOUBLE / days_in_month)::DECIMAL(38,10), 3) AS lpd
FROM m
