-- uses: series_values
SELECT start_time,
       avg(value) FILTER (series_id IN (9, 16)) AS north,
       avg(value) FILTER (series_id = 10) AS south,
       avg(value) FILTER (series_id = 11) AS west,
       avg(value) FILTER (series_id = 12) AS houston,
       avg(value) FILTER (series_id = 13) AS coast,
       avg(value) FILTER (series_id = 14) AS east,
       avg(value) FILTER (series_id = 15) AS far_west,
       avg(value) FILTER (series_id = 17) AS north_central,
       avg(value) FILTER (series_id = 18) AS south_central,
       avg(value) FILTER (series_id = 19) AS southern,
       avg(value) FILTER (series_id = 21) AS system
FROM series_values
WHERE series_id BETWEEN 9 AND 21 AND series_id <> 20
GROUP BY start_time
