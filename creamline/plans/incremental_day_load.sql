-- uses: missing_source_dates
SELECT proc_date, count(*) AS rows FROM conformed
WHERE proc_date IN (SELECT proc_date FROM missing_source_dates) GROUP BY proc_date
