-- Daily centre summary: exact decimal sums rounded half away from zero,
-- kg-weighted quality, distinct farmers, incident count. Ratios are rounded
-- half away from zero on their decimal value.
SELECT proc_date, shift, hpc_plant_key, milk_type,
       max(hpc_code) AS hpc_code, max(plant_code) AS plant_code, max(hpc_name) AS hpc_name,
       max(plant_name) AS plant_name, max(area) AS area, max(region_code) AS region_code,
       max(region) AS region, max(zone) AS zone, max(route_code) AS route_code,
       round(sum(qty_ltr::DECIMAL(18,3)), 2)::DOUBLE AS qty_ltr,
       round(sum(qty_kg::DECIMAL(18,3)), 2)::DOUBLE AS qty_kg,
       count(DISTINCT farmer_code) AS farmer_count,
       count(*) AS delivery_count,
       round((sum(fat::DECIMAL(18,3) * qty_kg::DECIMAL(18,3))::DOUBLE
             / nullif(sum(qty_kg::DECIMAL(18,3))::DOUBLE, 0))::DECIMAL(38,10), 4)::DOUBLE AS avg_fat,
       round((sum(snf::DECIMAL(18,3) * qty_kg::DECIMAL(18,3))::DOUBLE
             / nullif(sum(qty_kg::DECIMAL(18,3))::DOUBLE, 0))::DECIMAL(38,10), 4)::DOUBLE AS avg_snf,
       round(sum(fat_kg::DECIMAL(18,3)), 3)::DOUBLE AS total_fat_kg,
       round(sum(snf_kg::DECIMAL(18,3)), 3)::DOUBLE AS total_snf_kg,
       round(sum(base_price::DECIMAL(18,3)), 2)::DOUBLE AS total_base_price,
       round(sum(mcc_incentive::DECIMAL(18,3)), 2)::DOUBLE AS total_mcc_incentive,
       round(sum(qty_incentive::DECIMAL(18,3)), 2)::DOUBLE AS total_qty_incentive,
       round(sum(bonus::DECIMAL(18,3)), 2)::DOUBLE AS total_bonus,
       round(sum(dumping_amt::DECIMAL(18,3)), 2)::DOUBLE AS total_dumping_amt,
       round(sum(net_price::DECIMAL(18,3)), 2)::DOUBLE AS total_net_price,
       round((sum(net_price::DECIMAL(18,3))::DOUBLE / nullif(sum(qty_ltr::DECIMAL(18,3))::DOUBLE, 0))::DECIMAL(38,10), 4)::DOUBLE AS rate_per_ltr,
       round((sum(net_price::DECIMAL(18,3))::DOUBLE / nullif(sum(fat_kg::DECIMAL(18,3))::DOUBLE, 0))::DECIMAL(38,10), 4)::DOUBLE AS cost_per_fat_kg,
       count(*) FILTER (WHERE fat < 3.5 OR snf < 8.0) AS quality_incidents
FROM conformed
GROUP BY proc_date, shift, hpc_plant_key, milk_type
