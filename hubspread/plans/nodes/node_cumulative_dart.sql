-- uses: point_spreads
SELECT *, sum(pnl) OVER (PARTITION BY settlement_point ORDER BY day) AS cumulative_pnl
FROM (
    SELECT settlement_point, hour_start::DATE AS day, count(*) AS hours, sum(dart) AS pnl
    FROM point_spreads GROUP BY ALL
)
