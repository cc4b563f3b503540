SELECT l.proc_date, l.row_count AS landed_rows, count(d.txn_id) AS late_rows,
       count(DISTINCT d.txn_id) AS late_txns,
       coalesce(round(sum(d.qty_ltr::DECIMAL(18,3)), 2), 0)::DOUBLE AS late_litres
FROM landed_days l LEFT JOIN deliveries d ON d.mcs_date = l.proc_date AND d.entered_at > l.written_at
GROUP BY l.proc_date, l.row_count
