WITH v AS (
  SELECT txn_id, count(*) AS n,
         count(DISTINCT (mcs_date, plant, hpc_code, hpc_name, plant_name, area, region_code, region, zone,
                         route_code, shift, vendor, farmer_code, farmer_name, milk_type, milk_type_desc,
                         qty_ltr, qty_kg, fat, snf, fat_kg, snf_kg, base_price, mcc_incentive,
                         qty_incentive, bonus, dumping_amt, net_price)) AS versions
  FROM deliveries GROUP BY txn_id
),
td AS (SELECT DISTINCT txn_id, mcs_date FROM deliveries)
SELECT d.mcs_date AS proc_date, d.source_rows, t.distinct_txns, d.source_rows - t.distinct_txns AS extra_rows,
       t.repeated_txns, t.restated_txns
FROM (SELECT mcs_date, count(*) AS source_rows FROM deliveries GROUP BY mcs_date) d
JOIN (SELECT td.mcs_date, count(*) AS distinct_txns,
             count(*) FILTER (WHERE v.n > 1 AND v.versions = 1) AS repeated_txns,
             count(*) FILTER (WHERE v.versions > 1) AS restated_txns
      FROM td JOIN v USING (txn_id) GROUP BY td.mcs_date) t USING (mcs_date)
