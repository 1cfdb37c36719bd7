-- uses: readings
SELECT series_id, dayname(start_time) AS weekday_name, avg(reading) AS reading FROM readings GROUP BY ALL
