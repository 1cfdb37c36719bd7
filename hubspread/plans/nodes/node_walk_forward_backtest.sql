-- uses: node_cumulative_dart, catalogued_prices
WITH usable AS (
    SELECT *, start_time::DATE + unnest(range(1, 29))::INT AS day
    FROM catalogued_prices
    WHERE value IS NOT NULL AND market_type || interval_minutes IN ('DAM60', 'RTM15')
), times AS (
    SELECT settlement_point, day, market_type, start_time, avg(value) AS price
    FROM usable WHERE loaded_at < (day - 1) + TIME '10:00' GROUP BY ALL
), hours AS (
    SELECT settlement_point, day, date_trunc('hour', start_time) AS hour_start,
           avg(price) FILTER (market_type = 'DAM') - avg(price) FILTER (market_type = 'RTM') AS dart
    FROM times GROUP BY ALL
), signals AS (
    SELECT settlement_point, day, pnl, count(dart) AS known_hours, avg(dart) AS signal
    FROM node_cumulative_dart LEFT JOIN hours USING (settlement_point, day) GROUP BY ALL
), trades AS (
    SELECT *, CASE WHEN signal > 0.000001 THEN -1 WHEN signal < -0.000001 THEN 1 ELSE 0 END AS volume FROM signals
)
SELECT settlement_point, day, known_hours, signal, volume, -volume * pnl AS pnl,
       sum(-volume * pnl) OVER (PARTITION BY settlement_point ORDER BY day) AS cumulative_pnl
FROM trades
