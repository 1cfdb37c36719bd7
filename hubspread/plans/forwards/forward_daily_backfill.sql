-- uses: curve_days
WITH calendar AS (
    SELECT curve_id, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS day
    FROM curve_days GROUP BY curve_id
),
priced AS (SELECT * FROM curve_days WHERE price IS NOT NULL)
SELECT calendar.curve_id, day, CASE WHEN trade_date = day THEN priced.price END AS price,
       priced.price AS filled_price, trade_date AS filled_from
FROM calendar ASOF LEFT JOIN priced ON calendar.curve_id = priced.curve_id AND day <= trade_date
