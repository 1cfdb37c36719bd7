-- uses: catalogued_prices
SELECT curve_id, settlement_point, market_type, start_time, value
FROM catalogued_prices
WHERE starts_with(settlement_point, 'HB') AND settlement_point <> 'HB' AND value IS NOT NULL
