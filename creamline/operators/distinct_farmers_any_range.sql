-- Distinct real farmers of every scope in each span of months.
WITH months AS (
  SELECT DISTINCT (year(proc_date) * 100 + month(proc_date))::INT AS ym FROM conformed
), real AS (
  SELECT DISTINCT farmer_code, (year(proc_date) * 100 + month(proc_date))::INT AS ym,
         unnest([{'t': 'company', 'v': ''}, {'t': 'zone', 'v': zone}, {'t': 'region', 'v': region},
                 {'t': 'plant', 'v': plant_code}, {'t': 'centre', 'v': hpc_plant_key}]) AS s
  FROM conformed WHERE farmer_code IS NOT NULL AND farmer_code_seq <> '9999'
)
SELECT s.t AS scope_type, s.v AS scope_value, a.ym AS first_ym, b.ym AS last_ym, count(DISTINCT farmer_code) AS farmers
FROM months a JOIN months b ON a.ym <= b.ym JOIN real r ON r.ym BETWEEN a.ym AND b.ym
WHERE s.t = 'company' OR s.v <> '' GROUP BY ALL
