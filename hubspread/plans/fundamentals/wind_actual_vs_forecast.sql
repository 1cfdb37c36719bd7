-- uses: renewable_actuals, renewable_forecasts
SELECT start_time,
       a.panhandle AS panhandle_actual, a.coastal AS coastal_actual, a.south AS south_actual,
       a.west AS west_actual, a.north AS north_actual,
       f.panhandle AS panhandle_forc, f.coastal AS coastal_forc, f.south AS south_forc,
       f.west AS west_forc, f.north AS north_forc
FROM renewable_actuals a JOIN renewable_forecasts f USING (start_time)
WHERE a.series_type = 'WindPowerActuals' AND f.series_type = 'WindPowerForecast'
