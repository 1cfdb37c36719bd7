-- uses: curve_days
SELECT *, lead(trade_date, 14) OVER history AS lead_date, lead(price, 14) OVER history AS lead_price,
       lead(price, 14) OVER history - price AS price_change
FROM curve_days
WINDOW history AS (PARTITION BY curve_id ORDER BY trade_date)
