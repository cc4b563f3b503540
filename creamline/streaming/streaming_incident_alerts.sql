-- The newest version of each failing transaction, with the first time any
-- of its versions failed.
WITH first AS (SELECT txn_id, min(entered_at) AS first_alert_at FROM deliveries
               WHERE fat < 3.5 OR snf < 8.0 GROUP BY txn_id)
SELECT c.txn_id, c.proc_date, c.hpc_plant_key, c.farmer_code, c.fat, c.snf,
       CASE WHEN c.fat < 3.5 THEN 'LOW_FAT' ELSE 'LOW_SNF' END AS incident_type, f.first_alert_at
FROM conformed c JOIN first f USING (txn_id)
WHERE c.fat < 3.5 OR c.snf < 8.0
