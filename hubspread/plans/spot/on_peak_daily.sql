-- uses: dart_spread
WITH peak AS (SELECT *, start_time::DATE AS day FROM dart_spread WHERE hour(start_time) BETWEEN 6 AND 21),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM peak)
SELECT day, avg(north_rt) AS north_rt, avg(north_da) AS north_da, avg(north_dart) AS north_dart
FROM calendar LEFT JOIN peak USING (day)
GROUP BY day
