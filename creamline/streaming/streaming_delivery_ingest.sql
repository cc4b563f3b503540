SELECT txn_id, proc_date, hpc_plant_key, farmer_code, farmer_code_seq, milk_type, shift, qty_ltr,
       qty_kg, fat, snf, net_price, entered_at
FROM conformed
