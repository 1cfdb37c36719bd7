-- uses: lake_settlements, point_hours
WITH lake_times AS (
    SELECT upper(hub) AS hub, target_time, avg(value) AS price
    FROM lake_settlements WHERE target_time IS NOT NULL AND value IS NOT NULL GROUP BY ALL
),
lake AS (SELECT hub, date_trunc('hour', target_time) AS hour_start, avg(price) AS price FROM lake_times GROUP BY ALL),
store AS (
    SELECT settlement_point AS hub, hour_start, price FROM point_hours
    WHERE market_type = 'RTM' AND settlement_point IN ('HB_HOUSTON', 'HB_NORTH', 'HB_SOUTH', 'HB_WEST')
)
SELECT hub, hour_start::DATE AS day,
       count(*) FILTER (lake.price IS NOT NULL AND store.price IS NOT NULL) AS both_hours,
       count(*) FILTER (store.price IS NULL) AS lake_only_hours,
       count(*) FILTER (lake.price IS NULL) AS store_only_hours,
       count(*) FILTER (round(abs(lake.price - store.price), 6) > 0.01) AS differing_hours
FROM lake FULL JOIN store USING (hub, hour_start)
GROUP BY ALL
