-- uses: load_actuals
SELECT start_time, north AS north_actual, houston AS houston_actual, west AS west_actual,
       wz_far_west AS far_west_actual, south AS south_actual, total AS total_actual
FROM load_actuals
