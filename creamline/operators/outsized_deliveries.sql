-- Deliveries of more than ten times the median of their farmer's volumes.
-- Volumes are compared in thousandths of a litre, twice the median as a sum of the two middle ones.
WITH ranked AS (
  SELECT farmer_code, (qty_ltr * 1000)::DECIMAL(28,0)::BIGINT AS ml,
         row_number() OVER (PARTITION BY farmer_code ORDER BY qty_ltr) AS rank,
         count(*) OVER (PARTITION BY farmer_code) AS n
  FROM conformed WHERE farmer_code IS NOT NULL AND qty_ltr IS NOT NULL
), usual AS (
  SELECT farmer_code, sum(CASE WHEN n % 2 = 1 THEN 2 * ml ELSE ml END) AS twice_median
  FROM ranked WHERE rank IN ((n + 1) // 2, n // 2 + 1) GROUP BY farmer_code
)
SELECT txn_id, proc_date, hpc_plant_key, farmer_code, qty_ltr, twice_median / 2000.0::DOUBLE AS median_ltr, net_price
FROM conformed JOIN usual USING (farmer_code)
WHERE 2 * (qty_ltr * 1000)::DECIMAL(28,0) > 10 * twice_median
