-- uses: gas_nearby_months
SELECT trade_date + age::INT AS day, max(trade_date) AS gas_date, arg_max(prompt_price, trade_date) AS gas_price
FROM gas_nearby_months, generate_series(1, 7) AS ages (age)
WHERE prompt_price IS NOT NULL
GROUP BY ALL
