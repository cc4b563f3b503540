-- Moves between main centres, from each farmer's ranked months.
WITH centre_months AS (
  SELECT farmer_code, year(proc_date) AS yr, month(proc_date) AS mth, hpc_plant_key,
         coalesce(sum(qty_ltr::DECIMAL(18,4)), 0) AS litres
  FROM conformed
  WHERE farmer_code IS NOT NULL AND hpc_plant_key IS NOT NULL AND farmer_code_seq <> '9999'
  GROUP BY ALL
), farmer_months AS (
  SELECT farmer_code, yr, mth, sum(litres) AS litres,
         first(hpc_plant_key ORDER BY litres DESC, hpc_plant_key) AS main
  FROM centre_months GROUP BY ALL
), compared AS (
  SELECT *, lag(main) OVER w AS from_key, lag(litres) OVER w AS litres_before
  FROM farmer_months WINDOW w AS (PARTITION BY farmer_code ORDER BY yr, mth)
)
SELECT yr::INT AS yr, mth::INT AS mth, from_key, main AS to_key, count(*) AS farmers,
       round(sum(litres_before), 2)::DOUBLE AS litres_before, round(sum(litres), 2)::DOUBLE AS litres_after
FROM compared WHERE from_key <> main GROUP BY ALL
