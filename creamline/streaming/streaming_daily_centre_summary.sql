-- uses: daily_centre_summary
SELECT proc_date, shift, hpc_plant_key, milk_type, qty_ltr, farmer_count, delivery_count, avg_fat,
       total_net_price, quality_incidents
FROM daily_centre_summary
