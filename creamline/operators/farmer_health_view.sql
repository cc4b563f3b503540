-- uses: farmer_health, period_snapshot
SELECT h.hpc_plant_key, h.total_farmers, h.consistent, h.irregular, h.consistency_pct, h.churned,
       h.acquired, h.net_change, h.attrition_pct, h.segment, s.hpc_name, s.region, s.zone, s.plant_code
FROM farmer_health h
JOIN (SELECT hpc_plant_key, max(hpc_name) AS hpc_name, max(region) AS region, max(zone) AS zone,
             max(plant_code) AS plant_code FROM period_snapshot GROUP BY hpc_plant_key) s USING (hpc_plant_key)
