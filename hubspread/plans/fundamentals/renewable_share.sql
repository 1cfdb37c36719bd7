-- uses: readings
SELECT *, load_gw - renewable_gw AS net_load_gw, renewable_gw / nullif(load_gw, 0) AS renewable_share
FROM (
    SELECT start_time, max(reading) FILTER (series_id = 123) / 1000 AS load_gw,
           (max(reading) FILTER (series_id = 22) + max(reading) FILTER (series_id = 106)) / 1000 AS renewable_gw
    FROM readings WHERE series_id IN (22, 106, 123) GROUP BY start_time
)
