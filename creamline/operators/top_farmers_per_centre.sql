-- uses: monthly_farmer_summary
WITH f AS (SELECT * FROM monthly_farmer_summary
           WHERE yr * 100 + mth = (SELECT max(yr * 100 + mth) FROM monthly_farmer_summary)
             AND farmer_code_seq IS NOT NULL AND farmer_code_seq <> '9999'),
r AS (SELECT *, row_number() OVER (PARTITION BY hpc_plant_key
                                   ORDER BY total_net_price DESC NULLS LAST, farmer_code) AS rk FROM f)
SELECT hpc_plant_key, rk::INT AS rank, farmer_code, farmer_name, delivery_days,
       round(lpd::DECIMAL(18,3), 1)::DOUBLE AS lpd, round(avg_fat::DECIMAL(18,4), 3)::DOUBLE AS avg_fat,
       round(total_net_price::DECIMAL(18,2), 0)::DOUBLE AS payout
FROM r WHERE rk <= 10
