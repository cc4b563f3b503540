-- uses: daily_centre_summary
-- Daily rows that differ between the deliveries entered before June 2025 and all of them.
WITH early AS (
  SELECT mcs_date AS proc_date, shift, plant || '_' || hpc_code AS hpc_plant_key,
         CASE milk_type_desc WHEN 'CGM' THEN 'Cow' WHEN 'BGM' THEN 'Buffalo' ELSE coalesce(milk_type_desc, 'Unknown') END AS milk_type,
         qty_ltr, vendor, net_price, fat, snf
  FROM deliveries WHERE entered_at < TIMESTAMP '2025-06-01'
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY entered_at DESC, qty_ltr DESC NULLS LAST, net_price DESC NULLS LAST) = 1
), before AS (
  SELECT proc_date, shift, hpc_plant_key, milk_type, round(sum(qty_ltr::DECIMAL(18,3)), 2)::DOUBLE AS qty_ltr,
         count(DISTINCT vendor) AS farmer_count, count(*) AS delivery_count,
         round(sum(net_price::DECIMAL(18,3)), 2)::DOUBLE AS total_net_price,
         count(*) FILTER (WHERE fat < 3.5 OR snf < 8.0) AS quality_incidents
  FROM early GROUP BY ALL
), pairs AS (
  SELECT coalesce(a.proc_date, b.proc_date) AS proc_date, coalesce(a.shift, b.shift) AS shift,
         coalesce(a.hpc_plant_key, b.hpc_plant_key) AS hpc_plant_key, coalesce(a.milk_type, b.milk_type) AS milk_type,
         CASE WHEN b.proc_date IS NULL THEN 'added' WHEN a.proc_date IS NULL THEN 'removed' ELSE 'changed' END AS change,
         a.qty_ltr, a.farmer_count, a.delivery_count, a.total_net_price, a.quality_incidents,
         b.qty_ltr AS old_qty_ltr, b.total_net_price AS old_net_price,
         b.farmer_count AS f, b.delivery_count AS d, b.quality_incidents AS q
  FROM daily_centre_summary a FULL JOIN before b
    ON a.proc_date = b.proc_date AND a.shift IS NOT DISTINCT FROM b.shift
   AND a.hpc_plant_key IS NOT DISTINCT FROM b.hpc_plant_key AND a.milk_type = b.milk_type
)
SELECT * EXCLUDE (f, d, q) FROM pairs
WHERE (qty_ltr, farmer_count, delivery_count, total_net_price, quality_incidents)
      IS DISTINCT FROM (old_qty_ltr, f, d, old_net_price, q) OR change <> 'changed'
