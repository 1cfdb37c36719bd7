-- uses: series_values
SELECT start_time, series_type,
       avg(value) FILTER (series_id IN (32, 33)) AS panhandle,
       avg(value) FILTER (series_id IN (35, 36)) AS coastal,
       avg(value) FILTER (series_id IN (38, 39)) AS south,
       avg(value) FILTER (series_id IN (41, 42)) AS west,
       avg(value) FILTER (series_id IN (44, 45)) AS north,
       avg(value) FILTER (series_id IN (108, 109)) AS system_wide
FROM series_values JOIN series_curves USING (series_id)
WHERE series_type IS NOT NULL AND series_id IN (32, 33, 35, 36, 38, 39, 41, 42, 44, 45, 108, 109)
GROUP BY ALL
