-- uses: readings
WITH dated AS (SELECT *, start_time::DATE AS day FROM readings),
calendar AS (
    SELECT series_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY series_id
),
periods AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain,
           unnest([day, day + (7 - isodow(day))::INT, last_day(day)]) AS period_end
    FROM calendar
)
SELECT series_id, grain, period_end, count(reading) AS readings, avg(reading) AS mean_value,
       coalesce(sum(reading), 0) AS total
FROM periods LEFT JOIN dated USING (series_id, day)
GROUP BY ALL
