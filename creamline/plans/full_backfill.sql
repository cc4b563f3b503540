SELECT txn_id, proc_date, hpc_plant_key, farmer_code, milk_type, qty_ltr, net_price FROM conformed
WHERE proc_date BETWEEN date_trunc('month', DATE '2025-06-30' - INTERVAL 45 DAY)::DATE AND DATE '2025-06-30'
