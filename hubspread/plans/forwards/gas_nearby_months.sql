-- uses: gas_forward_curve
WITH strips AS (
    SELECT trade_date, strip, datediff('month', trade_date, strip) AS months_ahead, avg(settlement_price) AS price
    FROM gas_forward_curve WHERE day(strip) = 1 GROUP BY ALL
)
SELECT trade_date, m1.strip AS strip_1, m1.price AS prompt_price, m2.strip AS strip_2, m2.price AS second_nearest,
       m3.strip AS strip_3, m3.price AS third_nearest
FROM strips m1 JOIN strips m2 USING (trade_date) JOIN strips m3 USING (trade_date)
WHERE m1.months_ahead = 1 AND m2.months_ahead = 2 AND m3.months_ahead = 3
