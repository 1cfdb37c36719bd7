-- uses: hourly_outages
SELECT last_day(hour_start) AS month_end, avg(COLUMNS('_total$'))
FROM (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly_outages
) LEFT JOIN hourly_outages USING (hour_start)
GROUP BY month_end
