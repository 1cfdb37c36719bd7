-- The lake's settlement prices of the four hubs.
SELECT hub, target_time, value::DOUBLE AS value
FROM lake_curves
JOIN (VALUES ('p1hou', 'HB_Houston'), ('p2nor', 'HB_North'), ('p3sou', 'HB_South'), ('p4wes', 'HB_West'))
    hubs (curve_key, hub) USING (curve_key)
WHERE feed = 'settlement'
