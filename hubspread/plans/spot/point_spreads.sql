-- uses: point_hours
SELECT settlement_point, hour_start, da.price AS da_price, rt.price AS rt_price, da.price - rt.price AS dart
FROM point_hours da JOIN point_hours rt USING (settlement_point, hour_start)
WHERE da.market_type = 'DAM' AND rt.market_type = 'RTM'
