-- uses: point_hours
WITH hubs AS (SELECT * FROM point_hours WHERE market_type = 'RTM' AND settlement_point LIKE 'HB_%'),
clock AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS start_time FROM hubs)
SELECT start_time,
       max(price) FILTER (settlement_point = 'HB_NORTH') AS north_rt,
       max(price) FILTER (settlement_point = 'HB_WEST') AS west_rt,
       max(price) FILTER (settlement_point = 'HB_SOUTH') AS south_rt,
       max(price) FILTER (settlement_point = 'HB_HOUSTON') AS houston_rt
FROM clock LEFT JOIN hubs ON hour_start = start_time
GROUP BY start_time
