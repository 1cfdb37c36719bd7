-- uses: catalogued_prices
WITH days AS (SELECT curve_id, start_time::DATE AS day, avg(value) AS price FROM catalogued_prices GROUP BY ALL),
calendar AS (
    SELECT curve_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY curve_id
)
SELECT * FROM calendar LEFT JOIN days USING (curve_id, day)
