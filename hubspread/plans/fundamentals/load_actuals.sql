-- uses: series_values
SELECT start_time,
       avg(value) FILTER (series_id = 110) AS wz_coast,
       avg(value) FILTER (series_id = 111) AS wz_east,
       avg(value) FILTER (series_id = 112) AS wz_far_west,
       avg(value) FILTER (series_id = 113) AS wz_north,
       avg(value) FILTER (series_id = 114) AS wz_north_central,
       avg(value) FILTER (series_id = 115) AS wz_southern,
       avg(value) FILTER (series_id = 116) AS wz_south_central,
       avg(value) FILTER (series_id = 117) AS wz_west,
       avg(value) FILTER (series_id = 119) AS north,
       avg(value) FILTER (series_id = 120) AS south,
       avg(value) FILTER (series_id = 121) AS west,
       avg(value) FILTER (series_id = 122) AS houston,
       avg(value) FILTER (series_id = 123) AS total
FROM series_values
WHERE series_id BETWEEN 110 AND 123 AND series_id <> 118
GROUP BY start_time
