-- uses: catalogued_prices
SELECT curve_id, (hour(start_time) + 1)::INT AS hour_ending, avg(value) AS price
FROM catalogued_prices
GROUP BY ALL
