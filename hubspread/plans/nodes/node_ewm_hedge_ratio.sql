-- uses: point_hours
-- Weights are taken from a point's first hour, which cancels out and holds for histories of up to 75 years.
WITH pairs AS (
    SELECT point.settlement_point, hour_start, hub.price AS x, point.price AS y,
           pow(2, datediff('hour', min(hour_start) OVER (PARTITION BY point.settlement_point), hour_start) / 720) AS w
    FROM point_hours point JOIN point_hours hub USING (market_type, hour_start)
    WHERE market_type = 'RTM' AND hub.settlement_point = 'HB_NORTH' AND point.settlement_point <> 'HB_NORTH'
),
means AS (
    SELECT settlement_point, day, weighted_avg(x, w) AS mx, weighted_avg(y, w) AS my, weighted_avg(x * x, w) AS xx,
           weighted_avg(y * y, w) AS yy, weighted_avg(x * y, w) AS xy
    FROM (SELECT DISTINCT settlement_point, hour_start::DATE AS day FROM pairs) JOIN pairs USING (settlement_point)
    WHERE hour_start::DATE <= day
    GROUP BY settlement_point, day
),
moments AS (
    SELECT *, xy - mx * my AS cov, CASE WHEN xx - mx * mx > 1e-4 * xx THEN xx - mx * mx END AS vx,
           CASE WHEN yy - my * my > 1e-4 * yy THEN yy - my * my END AS vy
    FROM means
)
SELECT settlement_point, day, cov / vx AS hedge_ratio, my - cov / vx * mx AS intercept,
       cov / sqrt(vx * vy) AS correlation
FROM moments
