-- uses: market_prices
WITH spikes AS (
    SELECT curve_id, start_time, max(value) AS price
    FROM market_prices WHERE market_type = 'RTM' GROUP BY ALL HAVING max(value) >= 200
),
pauses AS (
    SELECT *, start_time > lag(start_time) OVER history + INTERVAL 15 MINUTE AS paused
    FROM spikes WINDOW history AS (PARTITION BY curve_id ORDER BY start_time)
),
numbered AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY curve_id ORDER BY start_time) AS episode FROM pauses)
SELECT curve_id, min(start_time) AS first_time, max(start_time) AS last_time,
       count(*) AS spikes, max(price) AS peak_price, avg(price) AS mean_price
FROM numbered
GROUP BY curve_id, episode
