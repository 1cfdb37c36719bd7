SELECT 'prices' AS source, curve_id::VARCHAR AS curve, start_time, if(isnan(value), NULL, value) AS value, loaded_at,
       NULL::DATE AS reference_date
FROM prices
UNION ALL
SELECT 'series',
       CASE series_id WHEN 119 THEN 'north' WHEN 120 THEN 'south' WHEN 121 THEN 'west' WHEN 122 THEN 'houston'
                      WHEN 123 THEN 'total' WHEN 22 THEN 'system_wide' WHEN 106 THEN 'system_wide'
                      ELSE series_id::VARCHAR END,
       start_time, if(isnan(value), NULL, value), loaded_at, NULL
FROM series
UNION ALL
SELECT 'lake_curves', curve_key, target_time, value::DOUBLE, NULL, reference_date FROM lake_curves
