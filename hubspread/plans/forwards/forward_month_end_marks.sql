WITH quotes AS (
    SELECT curve_id, expiration_date, trade_date, settlement_price
    FROM forward_prices JOIN forward_curves USING (curve_id)
    WHERE NOT isnan(settlement_price)
    QUALIFY row_number() OVER (PARTITION BY curve_id, trade_date ORDER BY loaded_at DESC, settlement_price DESC) = 1
),
lives AS (
    SELECT curve_id, min(trade_date) AS born, least(expiration_date, (SELECT max(trade_date) FROM quotes)) AS ended
    FROM quotes GROUP BY curve_id, expiration_date
),
live_days AS (SELECT curve_id, unnest(generate_series(born, ended, INTERVAL 1 DAY))::DATE AS day FROM lives),
month_ends AS (SELECT curve_id, day AS month_end FROM live_days WHERE day = last_day(day))
SELECT month_ends.curve_id, month_end, trade_date AS quote_date, settlement_price AS mark,
       (month_end - trade_date)::INT AS stale_days
FROM month_ends ASOF JOIN quotes ON month_ends.curve_id = quotes.curve_id AND month_end >= trade_date
