-- uses: forward_short_pnl
WITH form AS (
    SELECT today.delivery_date, greatest(avg(past.spread), 0) AS futures, greatest(avg(past.north_dart), 0) AS dart
    FROM forward_short_pnl today
    LEFT JOIN forward_short_pnl past ON today.delivery_date - past.delivery_date BETWEEN 15 AND 74
    GROUP BY today.delivery_date
),
allocated AS (
    SELECT delivery_date, forward_price, north_da, north_dart, spread,
           coalesce(futures / nullif(futures + dart, 0), 0.5) AS futures_share,
           -200 * futures_share AS futures_volume, -200 * (1 - futures_share) AS dart_volume,
           -16 * futures_volume * spread AS futures_pnl, -16 * dart_volume * north_dart AS dart_pnl
    FROM forward_short_pnl JOIN form USING (delivery_date)
)
SELECT *, futures_pnl + dart_pnl AS total_pnl,
       sum(futures_pnl + dart_pnl) OVER (ORDER BY delivery_date) AS cumulative_pnl
FROM allocated
