-- uses: load_actuals
WITH names AS (
    SELECT ['wz_coast', 'wz_east', 'wz_far_west', 'wz_north', 'wz_north_central', 'wz_southern',
            'wz_south_central', 'wz_west', 'north', 'south', 'west', 'houston', 'total'] AS zones
),
pairs AS (SELECT col_a, unnest(zones) AS col_b FROM (SELECT unnest(zones) AS col_a, zones FROM names)),
cells AS (UNPIVOT load_actuals ON COLUMNS(* EXCLUDE (start_time)) INTO NAME zone VALUE mw),
found AS (
    SELECT a.zone AS col_a, b.zone AS col_b, corr(a.mw, b.mw) AS correlation
    FROM cells a JOIN cells b USING (start_time)
    GROUP BY ALL HAVING stddev_pop(a.mw) > 1e-9 AND stddev_pop(b.mw) > 1e-9
)
SELECT * FROM pairs LEFT JOIN found USING (col_a, col_b)
