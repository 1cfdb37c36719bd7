-- uses: forward_short_pnl, forward_at_lead, contract_prices
WITH positions AS (SELECT * FROM forward_short_pnl JOIN forward_at_lead USING (delivery_date)),
calendar AS (
    SELECT unnest(generate_series(min(quote_date), max(delivery_date), INTERVAL 1 DAY))::DATE AS day FROM positions
), marks AS (
    SELECT day, delivery_date, forward_price, arg_max(price, trade_date) AS mark
    FROM calendar
    JOIN positions ON quote_date <= day AND day < delivery_date
    JOIN contract_prices quotes ON quotes.contract = positions.contract AND strip = delivery_date AND trade_date <= day
    WHERE price IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT day, count(mark) AS open_positions, coalesce(sum(1600 * (forward_price - mark)), 0) AS unrealised_pnl,
           (SELECT coalesce(sum(futures_pnl), 0) FROM positions WHERE delivery_date <= day) AS realised_pnl
    FROM calendar LEFT JOIN marks USING (day)
    GROUP BY day
)
SELECT *, coalesce(unrealised_pnl + realised_pnl - lag(unrealised_pnl + realised_pnl) OVER (ORDER BY day), 0)
          AS margin_flow
FROM days
