-- Conformed delivery rows: the newest version of each txn_id (latest
-- entered_at, then greatest qty_ltr, then greatest net_price), renamed,
-- keyed and with milk codes mapped to names.
SELECT txn_id, mcs_date AS proc_date, plant AS plant_code, hpc_code,
       plant || '_' || hpc_code AS hpc_plant_key, hpc_name, plant_name, area, region_code,
       region, zone, route_code, shift, vendor AS farmer_code, farmer_code AS farmer_code_seq,
       farmer_name,
       CASE WHEN milk_type_desc IS NULL THEN 'Unknown'
            WHEN milk_type_desc = 'CGM' THEN 'Cow'
            WHEN milk_type_desc = 'BGM' THEN 'Buffalo'
            ELSE milk_type_desc END AS milk_type,
       qty_ltr, qty_kg, fat, snf, fat_kg, snf_kg, base_price, mcc_incentive, qty_incentive,
       bonus, dumping_amt, net_price, entered_at
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY txn_id
                           ORDER BY entered_at DESC, qty_ltr DESC NULLS LAST,
                                    net_price DESC NULLS LAST) = 1
