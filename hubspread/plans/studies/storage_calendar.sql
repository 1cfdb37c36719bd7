-- uses: storage_vs_normal
SELECT month(day)::INT AS month, 'y' || year(day) AS label, *
FROM (
    SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS day
    FROM storage_vs_normal
) LEFT JOIN storage_vs_normal ON trade_date = day
