SELECT txn_id, proc_date, hpc_plant_key, hpc_code, plant_code, farmer_code, region, zone,
       milk_type, fat, snf, qty_ltr, dumping_amt,
       CASE WHEN fat < 3.5 THEN 'LOW_FAT' ELSE 'LOW_SNF' END AS incident_type
FROM conformed
WHERE fat < 3.5 OR snf < 8.0
