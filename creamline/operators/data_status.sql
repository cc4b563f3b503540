-- uses: daily_centre_summary, monthly_farmer_summary
SELECT (SELECT max(proc_date) FROM daily_centre_summary) AS latest_date,
       (SELECT max(proc_date) FROM daily_centre_summary WHERE proc_date <= DATE '2025-06-30') AS latest_snapshot,
       (SELECT count(DISTINCT hpc_plant_key) FROM daily_centre_summary) AS hpcs,
       (SELECT count(DISTINCT farmer_code) FROM monthly_farmer_summary) AS farmers
