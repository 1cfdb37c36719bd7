-- uses: contract_prices
WITH quoted AS (SELECT DISTINCT contract, trade_date AS day FROM contract_prices WHERE contract IS NOT NULL),
calendar AS (
    SELECT contract, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM quoted GROUP BY contract
)
SELECT contract, day, dayname(day) AS weekday_name, isodow(day) >= 6 AS is_weekend
FROM calendar ANTI JOIN quoted USING (contract, day)
