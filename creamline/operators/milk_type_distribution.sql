SELECT milk_type, count(*) AS rows, (milk_type IN ('1', '2'))::INT AS numeric_code
FROM conformed GROUP BY milk_type
