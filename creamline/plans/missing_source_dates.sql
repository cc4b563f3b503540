-- Window: from the later of 2025-06-30 minus 15 months and the first day of
-- the month of 2025-06-30 minus 45 days, to 2025-06-30.
SELECT DISTINCT mcs_date AS proc_date FROM deliveries
WHERE mcs_date BETWEEN greatest((DATE '2025-06-30' - INTERVAL 15 MONTH)::DATE,
                                date_trunc('month', DATE '2025-06-30' - INTERVAL 45 DAY)::DATE)
                   AND DATE '2025-06-30'
  AND mcs_date NOT IN (SELECT proc_date FROM landed_days)
