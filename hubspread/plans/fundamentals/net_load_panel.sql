-- uses: system_hours, outage_totals, point_hours
WITH outages AS (SELECT start_time AS hour_start, avg(resource_total) AS outage_mw FROM outage_totals GROUP BY ALL),
north AS (
    SELECT hour_start, max(price) FILTER (market_type = 'DAM') AS north_da,
           max(price) FILTER (market_type = 'RTM') AS north_rt
    FROM point_hours WHERE settlement_point = 'HB_NORTH' GROUP BY ALL
)
SELECT hour_start, load_mw, wind_mw, solar_mw, load_mw - wind_mw - solar_mw AS net_load_mw,
       outage_mw, north_da, north_rt
FROM system_hours LEFT JOIN outages USING (hour_start) LEFT JOIN north USING (hour_start)
WHERE load_mw IS NOT NULL
