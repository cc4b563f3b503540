-- uses: monthly_farmer_summary
WITH f AS (SELECT * FROM monthly_farmer_summary),
latest AS (SELECT max(yr * 100 + mth) AS ym FROM f)
SELECT hpc_plant_key, count(DISTINCT farmer_code) AS distinct_farmers
FROM f, latest
WHERE yr * 100 + mth = latest.ym AND farmer_code_seq IS NOT NULL AND farmer_code_seq <> '9999'
GROUP BY hpc_plant_key
