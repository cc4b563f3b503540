-- Payouts of closed months as of their close and as of now, where they differ.
-- The closing view takes, for each month that a version of a transaction names,
-- the newest version entered before the next month began.
WITH versions AS (
  SELECT txn_id, vendor AS farmer_code, plant || '_' || hpc_code AS hpc_plant_key, net_price, entered_at, qty_ltr,
         date_trunc('month', mcs_date)::DATE AS month
  FROM deliveries
), known AS (
  SELECT v.*, m.month AS closing_month,
         row_number() OVER (PARTITION BY v.txn_id, m.month
                            ORDER BY entered_at DESC, qty_ltr DESC NULLS LAST, net_price DESC NULLS LAST) AS newest
  FROM versions v JOIN (SELECT DISTINCT txn_id, month FROM versions) m
    ON v.txn_id = m.txn_id AND v.entered_at < m.month + INTERVAL 1 MONTH
), closing AS (
  SELECT * FROM known WHERE newest = 1 AND month = closing_month
), final AS (
  SELECT txn_id, farmer_code, hpc_plant_key, net_price, date_trunc('month', proc_date)::DATE AS month FROM conformed
), both_views AS (
  SELECT month, farmer_code, hpc_plant_key, net_price AS closed, NULL AS now, 0 AS late FROM closing
  UNION ALL
  SELECT month, farmer_code, hpc_plant_key, NULL, net_price,
         CASE WHEN (txn_id, month) IN (SELECT (txn_id, month) FROM closing) THEN 0 ELSE 1 END FROM final
), sums AS (
  SELECT month, farmer_code, hpc_plant_key, coalesce(round(sum(closed::DECIMAL(18,3)), 2), 0) AS closed,
         coalesce(round(sum(now::DECIMAL(18,3)), 2), 0) AS now, sum(late)::BIGINT AS late
  FROM both_views GROUP BY ALL
)
SELECT year(month)::INT AS yr, month(month)::INT AS mth, farmer_code, hpc_plant_key, closed::DOUBLE AS closed_payout,
       now::DOUBLE AS final_payout, (now - closed)::DOUBLE AS correction, late AS late_deliveries
FROM sums WHERE now <> closed
