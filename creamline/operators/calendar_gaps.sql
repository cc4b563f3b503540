WITH m AS (SELECT DISTINCT date_trunc('month', proc_date)::DATE AS m0 FROM landed_days),
d AS (SELECT unnest(generate_series(m0, last_day(m0), INTERVAL 1 DAY))::DATE AS missing_date FROM m)
SELECT missing_date, year(missing_date)::INT AS yr, month(missing_date)::INT AS mth
FROM d WHERE missing_date NOT IN (SELECT proc_date FROM landed_days)
