-- uses: gas_nearby_months, heat_rate_north
SELECT trade_date, strip_1 AS strip, prompt_price AS gas_price, hr
FROM gas_nearby_months
JOIN (SELECT trade_date, avg(settlement_price) AS hr FROM heat_rate_north GROUP BY ALL) USING (trade_date)
