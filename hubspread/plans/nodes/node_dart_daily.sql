-- uses: point_spreads
SELECT settlement_point, hour_start::DATE AS day, hour(hour_start) BETWEEN 6 AND 21 AS on_peak,
       count(*) AS hours, avg(da_price) AS da_price, avg(rt_price) AS rt_price, avg(dart) AS dart
FROM point_spreads
GROUP BY ALL
