-- uses: quality_incidents, period_snapshot
WITH q AS (SELECT * FROM quality_incidents
           WHERE date_trunc('month', proc_date) = date_trunc('month', (SELECT max(proc_date) FROM quality_incidents)))
SELECT q.hpc_plant_key, q.milk_type, max(s.hpc_name) AS hpc_name, max(s.region) AS region,
       max(s.zone) AS zone, max(s.plant_code) AS plant_code, count(*) AS incidents,
       min(incident_type) AS incident_type,
       round((sum(q.fat::DECIMAL(18,3))::DOUBLE / nullif(count(q.fat), 0))::DECIMAL(38,10), 3) AS avg_fat,
       round((sum(q.snf::DECIMAL(18,3))::DOUBLE / nullif(count(q.snf), 0))::DECIMAL(38,10), 3) AS avg_snf
FROM q JOIN period_snapshot s USING (hpc_plant_key)
GROUP BY q.hpc_plant_key, q.milk_type
