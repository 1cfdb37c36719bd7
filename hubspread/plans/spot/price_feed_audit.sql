WITH feed AS (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM prices),
times AS (
    SELECT curve_id, count(DISTINCT value) AS versions,
           epoch_us(start_time) - epoch_us(lag(start_time) OVER (PARTITION BY curve_id ORDER BY start_time)) AS gap
    FROM feed GROUP BY curve_id, start_time
),
by_time AS (
    SELECT curve_id, count(*) AS time_count, count(*) FILTER (versions > 1) AS conflict_count,
           max(gap) // 1000000 AS longest_gap_seconds
    FROM times GROUP BY curve_id
),
by_row AS (
    SELECT curve_id, count(*) AS row_count, count(*) - count(value) AS null_count,
           count(*) FILTER (loaded_at > start_time + INTERVAL 48 HOUR) AS late_count
    FROM feed GROUP BY curve_id
)
SELECT curve_id, price_curves.curve_id IS NOT NULL AS known, settlement_point, market_type,
       row_count, null_count, time_count, conflict_count, late_count, longest_gap_seconds
FROM by_row JOIN by_time USING (curve_id) LEFT JOIN price_curves USING (curve_id)
