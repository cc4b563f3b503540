-- uses: period_snapshot
SELECT (row_number() OVER (ORDER BY lm DESC, hpc_plant_key))::INT AS rank, hpc_plant_key, hpc_name,
       region, zone, lm
FROM period_snapshot WHERE mtd = 0 AND lm > 0
ORDER BY lm DESC, hpc_plant_key LIMIT 5
