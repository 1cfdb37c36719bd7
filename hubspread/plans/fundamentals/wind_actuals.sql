SELECT region AS curve_key, reference_date, target_time, value::DOUBLE AS value
FROM lake_curves
JOIN (VALUES ('w1nor', 'HB_North'), ('w2sou', 'HB_South'), ('w3wes', 'HB_West'), ('w4tot', 'Total'))
    regions (curve_key, region) USING (curve_key)
WHERE feed = 'wind_actual'
