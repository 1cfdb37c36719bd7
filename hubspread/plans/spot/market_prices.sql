-- The usable prices of day-ahead and real-time curves.
SELECT curve_id, settlement_point, market_type, start_time, value
FROM prices JOIN price_curves USING (curve_id)
WHERE NOT isnan(value)
  AND (market_type = 'DAM' AND interval_minutes = 60 OR market_type = 'RTM' AND interval_minutes = 15)
