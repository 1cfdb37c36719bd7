-- uses: load_actuals, load_forecasts
SELECT start_time,
       a.north AS north_actual, a.houston AS houston_actual, a.west AS west_actual,
       a.wz_far_west AS far_west_actual, a.south AS south_actual, a.total AS total_actual,
       f.north AS north_forc, f.houston AS houston_forc, f.west AS west_forc,
       f.far_west AS far_west_forc, f.south AS south_forc, f.system AS total_forc,
       north_actual - north_forc AS north_diff, houston_actual - houston_forc AS houston_diff,
       west_actual - west_forc AS west_diff, far_west_actual - far_west_forc AS far_west_diff,
       south_actual - south_forc AS south_diff, total_actual - total_forc AS total_diff
FROM load_actuals a JOIN load_forecasts f USING (start_time)
