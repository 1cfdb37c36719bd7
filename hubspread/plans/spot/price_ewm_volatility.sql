-- uses: time_prices
-- Weights are taken from a curve's first time, which cancels out and holds for histories of up to 18 years.
WITH weighted AS (
    SELECT *, price - lag(price) OVER history AS change,
           pow(2, datediff('microsecond', min(start_time) OVER history, start_time) / (7 * 86400e6)) AS weight
    FROM time_prices WINDOW history AS (PARTITION BY curve_id ORDER BY start_time)
)
SELECT curve_id, start_time, price, sum(price * weight) OVER history / sum(weight) OVER history AS ewm_price,
       sqrt(sum(change * change * weight) OVER history
            / sum(weight) FILTER (change IS NOT NULL) OVER history) AS ewm_volatility
FROM weighted WINDOW history AS (PARTITION BY curve_id ORDER BY start_time)
