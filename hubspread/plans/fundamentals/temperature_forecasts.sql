-- uses: series_values
SELECT start_time,
       avg(value) FILTER (series_id = 1) AS coast,
       avg(value) FILTER (series_id = 2) AS east,
       avg(value) FILTER (series_id = 3) AS far_west,
       avg(value) FILTER (series_id = 4) AS north,
       avg(value) FILTER (series_id = 5) AS north_central,
       avg(value) FILTER (series_id = 6) AS south_central,
       avg(value) FILTER (series_id = 7) AS southern,
       avg(value) FILTER (series_id = 8) AS west
FROM series_values JOIN series_curves USING (series_id)
WHERE series_id BETWEEN 1 AND 8
GROUP BY start_time
