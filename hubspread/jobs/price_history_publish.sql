SELECT CASE WHEN price_curves.curve_id IS NULL THEN 'unknown_curve'
            WHEN settlement_point IS NULL OR coalesce(market_type, '') NOT IN ('DAM', 'RTM')
                 OR coalesce(interval_minutes, 0) <= 0 THEN 'bad_curve'
            WHEN epoch_us(start_time::TIME) % (interval_minutes::BIGINT * 60000000) <> 0 THEN 'off_grid'
            WHEN value IS NULL OR isnan(value) THEN 'null_value'
            ELSE 'ok' END AS status,
       date_trunc('month', start_time)::DATE AS month,
       count(*) AS row_count, count(DISTINCT curve_id) AS curve_count, sum(if(isnan(value), NULL, value)) AS value_sum
FROM prices LEFT JOIN price_curves USING (curve_id)
GROUP BY ALL
