-- uses: real_time_prices, day_ahead_prices
SELECT *,
       north_da - north_rt AS north_dart,
       west_da - west_rt AS west_dart,
       south_da - south_rt AS south_dart,
       houston_da - houston_rt AS houston_dart
FROM real_time_prices JOIN day_ahead_prices USING (start_time)
