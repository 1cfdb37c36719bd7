-- uses: point_hours
SELECT point.settlement_point, hour_start, point.price - hub.price AS basis
FROM point_hours point JOIN point_hours hub USING (market_type, hour_start)
WHERE market_type = 'DAM' AND hub.settlement_point = 'HB_NORTH'
