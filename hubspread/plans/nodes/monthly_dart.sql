-- uses: point_spreads
SELECT settlement_point, last_day(hour_start) AS month_end, count(*) AS hours, avg(dart) AS mean_dart
FROM point_spreads
GROUP BY ALL
