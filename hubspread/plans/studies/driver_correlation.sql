-- uses: panel_with_fuel_leads
WITH names AS (
    SELECT ['north_dart', 'spread', 'wind_rt', 'wind_ma15', 'solar_rt', 'solar_ma15',
            'gas_price', 'hr', 'total_inter', 'lead_gas', 'lead_hr'] AS measures
),
pairs AS (SELECT col_a, unnest(measures) AS col_b FROM (SELECT unnest(measures) AS col_a, measures FROM names)),
cells AS (UNPIVOT panel_with_fuel_leads ON COLUMNS(* EXCLUDE (delivery_date)) INTO NAME measure VALUE amount),
found AS (
    SELECT a.measure AS col_a, b.measure AS col_b, corr(a.amount, b.amount) AS correlation
    FROM cells a JOIN cells b USING (delivery_date)
    GROUP BY ALL HAVING stddev_pop(a.amount) > 1e-9 AND stddev_pop(b.amount) > 1e-9
)
SELECT * FROM pairs LEFT JOIN found USING (col_a, col_b)
