-- uses: forward_daily_backfill
SELECT curve_id, date_trunc('week', day)::DATE + 6 AS week_end, avg(price) AS price
FROM forward_daily_backfill
GROUP BY ALL
