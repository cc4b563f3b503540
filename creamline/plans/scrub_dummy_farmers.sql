SELECT proc_date, count(*) FILTER (WHERE farmer_code LIKE '%9999') AS removed,
       count(*) FILTER (WHERE farmer_code IS NULL OR farmer_code NOT LIKE '%9999') AS kept
FROM conformed GROUP BY proc_date HAVING count(*) FILTER (WHERE farmer_code LIKE '%9999') > 0
