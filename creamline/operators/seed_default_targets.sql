WITH d(metric_key, target_value, unit, description) AS (VALUES
  ('farmerProductivity', 12.0, 'L/Farmer', 'Average litres per farmer per day'),
  ('hpcProductivity', 250.0, 'L/HPC', 'Average litres per HPC per day'),
  ('farmerPerHPC', 25.0, 'Count', 'Average number of farmers per HPC'),
  ('fat', 3.5, '%', 'Minimum average FAT percentage'),
  ('snf', 8.0, '%', 'Minimum average SNF percentage'),
  ('costPerKg', 900.0, '₹/Kg', 'Maximum cost per fat kilogram'),
  ('attrition', 8.0, '%', 'Maximum acceptable farmer attrition rate'))
SELECT metric_key, scope_type, scope_value, milk_type, target_value, unit, description, updated_at, updated_by
FROM targets
UNION ALL
SELECT metric_key, 'company', '', 'all', target_value::DOUBLE, unit, description, NULL::TIMESTAMP, NULL::BIGINT
FROM d WHERE metric_key NOT IN (SELECT metric_key FROM targets
                                WHERE scope_type = 'company' AND scope_value = '' AND milk_type = 'all')
