-- uses: point_hours
-- The best profit so far with 0 to 4 MWh in store is carried from each priced hour to the next; null is out of reach.
WITH RECURSIVE numbered AS (
    SELECT settlement_point, market_type, date_trunc('month', hour_start)::DATE AS month, price,
           row_number() OVER (PARTITION BY settlement_point, market_type, month ORDER BY hour_start) AS hours
    FROM point_hours
),
best (settlement_point, market_type, month, hours, with_0, with_1, with_2, with_3, with_4) AS (
    SELECT settlement_point, market_type, month, hours, 0::DOUBLE, -price / 0.85,
           NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
    FROM numbered WHERE hours = 1
    UNION ALL
    SELECT settlement_point, market_type, month, numbered.hours,
           greatest(with_0, with_1 + price),
           greatest(with_1, with_0 - price / 0.85, with_2 + price),
           greatest(with_2, with_1 - price / 0.85, with_3 + price),
           greatest(with_3, with_2 - price / 0.85, with_4 + price),
           greatest(with_4, with_3 - price / 0.85)
    FROM best JOIN numbered USING (settlement_point, market_type, month)
    WHERE numbered.hours = best.hours + 1
)
SELECT settlement_point, market_type, month, max(hours) AS hours, arg_max(with_0, hours) AS profit
FROM best
GROUP BY ALL
