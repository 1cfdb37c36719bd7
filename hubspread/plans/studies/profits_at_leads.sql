-- uses: forwards_at_leads, on_peak_daily
WITH margins AS (
    SELECT lead_days, delivery_date, settlement_price AS forward_price, north_da, north_dart,
           settlement_price - north_da AS spread
    FROM forwards_at_leads JOIN on_peak_daily ON day = delivery_date
)
SELECT *, 1600 * spread AS futures_pnl, 1600 * north_dart AS dart_pnl, 1600 * (spread + north_dart) AS total_pnl,
       sum(1600 * (spread + north_dart)) OVER (PARTITION BY lead_days ORDER BY delivery_date) AS cumulative_pnl
FROM margins
WHERE delivery_date >= DATE '2019-01-01' AND delivery_date NOT BETWEEN DATE '2021-02-10' AND DATE '2021-02-20'
  AND abs(spread) <= 500 AND north_dart IS NOT NULL
