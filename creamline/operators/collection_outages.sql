-- Runs of days without deliveries, found day by day over each centre's calendar.
WITH collected AS (
  SELECT DISTINCT hpc_plant_key, proc_date FROM conformed WHERE hpc_plant_key IS NOT NULL AND proc_date <= DATE '2025-06-30'
), calendar AS (
  SELECT hpc_plant_key, unnest(generate_series(min(proc_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
  FROM collected GROUP BY hpc_plant_key
), missing AS (
  SELECT hpc_plant_key, day, day NOT IN (SELECT proc_date FROM collected) AS load_gap,
         day - row_number() OVER (PARTITION BY hpc_plant_key ORDER BY day)::INT AS run
  FROM calendar ANTI JOIN collected ON calendar.hpc_plant_key = collected.hpc_plant_key AND day = proc_date
)
SELECT hpc_plant_key, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       (max(day) = DATE '2025-06-30')::INT AS ongoing, count(*) FILTER (WHERE load_gap) AS load_gap_days
FROM missing GROUP BY hpc_plant_key, run
