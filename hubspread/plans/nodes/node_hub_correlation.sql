-- uses: point_hours
SELECT point.settlement_point, hub.settlement_point AS hub, count(*) AS hours,
       CASE WHEN stddev_pop(point.price) > 1e-9 AND stddev_pop(hub.price) > 1e-9
            THEN corr(point.price, hub.price) END AS correlation
FROM point_hours point JOIN point_hours hub USING (market_type, hour_start)
WHERE market_type = 'RTM' AND hub.settlement_point IN ('HB_NORTH', 'HB_WEST', 'HB_SOUTH', 'HB_HOUSTON')
GROUP BY point.settlement_point, hub.settlement_point
