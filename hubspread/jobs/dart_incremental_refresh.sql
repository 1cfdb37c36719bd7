-- uses: monthly_dart
WITH calendar AS (
    SELECT DISTINCT settlement_point,
           last_day(unnest(generate_series(min(month_end), max(month_end), INTERVAL 1 DAY))) AS month_end
    FROM monthly_dart GROUP BY settlement_point
)
SELECT settlement_point, month_end, coalesce(hours, 0) AS hours, mean_dart,
       CASE WHEN mean_dart IS NOT NULL
            THEN sum(mean_dart) OVER (PARTITION BY settlement_point ORDER BY month_end) END AS cumulative_dart
FROM calendar LEFT JOIN monthly_dart USING (settlement_point, month_end)
