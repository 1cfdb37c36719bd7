WITH means AS (
    SELECT feed, curve_key, reference_date, target_time, avg(value) AS reading
    FROM lake_curves WHERE value IS NOT NULL GROUP BY ALL
)
SELECT own.*, other.reading AS benchmark, own.reading - other.reading AS difference,
       own.reading / nullif(other.reading, 0) AS ratio
FROM means own
JOIN means other ON own.feed = other.feed AND own.curve_key <> other.curve_key
    AND own.reference_date IS NOT DISTINCT FROM other.reference_date
    AND own.target_time IS NOT DISTINCT FROM other.target_time
WHERE other.curve_key = CASE WHEN other.feed = 'settlement' THEN 'p2nor'
                             WHEN other.feed IN ('wind_actual', 'wind_forecast') THEN 'w4tot'
                             WHEN other.feed = 'solar_forecast' THEN 's1tot' END
