-- uses: monthly_farmer_summary
-- June 2025 pairs against May 2025 pairs, real farmers only.
WITH f AS (
  SELECT * FROM monthly_farmer_summary
  WHERE delivery_days > 0 AND farmer_code_seq IS NOT NULL AND farmer_code_seq <> '9999'
),
c AS (SELECT hpc_plant_key AS k, farmer_code AS fc, delivery_days AS days, 1 AS one FROM f WHERE yr = 2025 AND mth = 6),
p AS (SELECT hpc_plant_key AS k, farmer_code AS fc, 1 AS one FROM f WHERE yr = 2025 AND mth = 5),
pairs AS (
  SELECT coalesce(c.k, p.k) AS hpc_plant_key, c.one IS NOT NULL AS in_c, p.one IS NOT NULL AS in_p, c.days
  FROM c FULL OUTER JOIN p ON c.k = p.k AND c.fc = p.fc
),
per AS (
  SELECT hpc_plant_key,
         count(*) FILTER (WHERE in_c) AS total_farmers,
         count(*) FILTER (WHERE in_c AND days >= 20) AS consistent,
         count(*) FILTER (WHERE in_c AND days BETWEEN 1 AND 9) AS irregular,
         count(*) FILTER (WHERE in_p AND NOT in_c) AS churned,
         count(*) FILTER (WHERE in_c AND NOT in_p) AS acquired,
         count(*) FILTER (WHERE in_p) AS prev_n
  FROM pairs GROUP BY hpc_plant_key
)
SELECT DATE '2025-06-30' AS snapshot_date, hpc_plant_key, total_farmers, consistent, irregular,
       CASE WHEN total_farmers > 0 THEN round((consistent * 100.0 / total_farmers)::DECIMAL(38,10), 1) ELSE 0 END AS consistency_pct,
       churned, acquired, acquired - churned AS net_change,
       CASE WHEN prev_n > 0 THEN round((churned * 100.0 / prev_n)::DECIMAL(38,10), 1) ELSE 0 END AS attrition_pct,
       CASE WHEN acquired > churned THEN 'Growing'
            WHEN churned * 100.0 / greatest(prev_n, 1) > 15 THEN 'Churning'
            WHEN consistent * 100.0 / greatest(total_farmers, 1) >= 60 THEN 'Stable'
            ELSE 'At Risk' END AS segment
FROM per
