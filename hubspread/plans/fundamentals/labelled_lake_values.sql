-- uses: lake_values
SELECT feed, coalesce(label, curve_key) AS curve_key, reference_date, target_time, value
FROM lake_values
LEFT JOIN (
    VALUES ('p1hou', 'HB_Houston'), ('p2nor', 'HB_North'), ('p3sou', 'HB_South'), ('p4wes', 'HB_West'),
           ('w1nor', 'HB_North'), ('w2sou', 'HB_South'), ('w3wes', 'HB_West'), ('w4tot', 'Total')
) labels (curve_key, label) USING (curve_key)
