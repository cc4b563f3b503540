-- uses: monthly_farmer_summary
WITH f AS (
  SELECT delivery_days, total_net_price FROM monthly_farmer_summary
  WHERE yr = 2025 AND mth = 6 AND delivery_days > 0
    AND farmer_code_seq IS NOT NULL AND farmer_code_seq <> '9999'
),
k AS (SELECT count(*) AS n, greatest(1, count(*) // 3) AS k1, greatest(1, (2 * count(*)) // 3) AS k2 FROM f),
dd AS (SELECT delivery_days AS v, row_number() OVER (ORDER BY delivery_days) AS rn FROM f),
mm AS (SELECT total_net_price AS v, row_number() OVER (ORDER BY total_net_price NULLS FIRST) AS rn FROM f)
SELECT coalesce(nullif((SELECT v FROM dd, k WHERE rn = k1), 0), 10)::DOUBLE AS f_low,
       coalesce(nullif((SELECT v FROM dd, k WHERE rn = k2), 0), 20)::DOUBLE AS f_high,
       coalesce(nullif((SELECT v FROM mm, k WHERE rn = k1), 0), 1000)::DOUBLE AS m_low,
       coalesce(nullif((SELECT v FROM mm, k WHERE rn = k2), 0), 5000)::DOUBLE AS m_high,
       (SELECT n FROM k) AS n
