-- uses: contract_prices
WITH quotes AS (SELECT * FROM contract_prices WHERE contract = 'END')
SELECT strip AS delivery_date, far.price AS second_week, near.price AS first_week, spot.price AS spot_price
FROM quotes far JOIN quotes near USING (strip) JOIN quotes spot USING (strip)
WHERE far.trade_date = strip - 14 AND near.trade_date = strip - 7 AND spot.trade_date = strip
