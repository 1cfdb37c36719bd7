-- uses: series_values
SELECT start_time, series_type,
       avg(value) FILTER (series_id IN (22, 106)) AS system_wide,
       avg(value) FILTER (series_id = 23) AS panhandle,
       avg(value) FILTER (series_id = 24) AS coastal,
       avg(value) FILTER (series_id = 25) AS south,
       avg(value) FILTER (series_id = 26) AS west,
       avg(value) FILTER (series_id = 27) AS north,
       avg(value) FILTER (series_id = 46) AS system_wide_1
FROM series_values JOIN series_curves USING (series_id)
WHERE series_type IS NOT NULL AND (series_id BETWEEN 22 AND 27 OR series_id IN (46, 106))
GROUP BY ALL
