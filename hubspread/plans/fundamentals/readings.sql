-- uses: series_values
SELECT series_id, start_time, avg(value) AS reading FROM series_values GROUP BY ALL
