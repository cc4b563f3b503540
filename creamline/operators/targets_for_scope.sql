WITH m(ord, metric_key) AS (VALUES (1, 'farmerProductivity'), (2, 'hpcProductivity'), (3, 'farmerPerHPC'),
                                   (4, 'fat'), (5, 'snf'), (6, 'costPerKg'), (7, 'attrition')),
s AS (SELECT DISTINCT scope_type, scope_value, milk_type FROM targets
      UNION SELECT 'company', '', 'all'),
c AS (SELECT metric_key, target_value, unit FROM targets
      WHERE scope_type = 'company' AND scope_value = '' AND milk_type = 'all')
SELECT s.scope_type, s.scope_value, s.milk_type, m.ord::INT AS ord, m.metric_key,
       CASE WHEN t.target_value IS NOT NULL AND NOT (s.scope_type = 'company' AND s.scope_value = '' AND s.milk_type = 'all')
            THEN t.target_value ELSE coalesce(c.target_value, 0) END AS target_value,
       coalesce(c.unit, '') AS unit,
       (t.target_value IS NOT NULL AND NOT (s.scope_type = 'company' AND s.scope_value = '' AND s.milk_type = 'all'))::INT AS is_overridden,
       coalesce(c.target_value, 0) AS company_value
FROM s CROSS JOIN m LEFT JOIN c USING (metric_key)
LEFT JOIN targets t ON t.scope_type = s.scope_type AND t.scope_value = s.scope_value
                   AND t.milk_type = s.milk_type AND t.metric_key = m.metric_key
