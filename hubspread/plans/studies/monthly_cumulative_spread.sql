-- uses: driver_panel
WITH calendar AS (
    SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE AS delivery_date
    FROM driver_panel
),
months AS (
    SELECT last_day(delivery_date) AS month_end, avg(north_dart) AS north_dart, avg(spread) AS spread,
           avg(total_inter) / 1000 AS total_inter_gw
    FROM calendar LEFT JOIN driver_panel USING (delivery_date) GROUP BY ALL
)
SELECT *, CASE WHEN spread IS NOT NULL THEN sum(spread) OVER (ORDER BY month_end) END AS cumulative_spread FROM months
