PIVOT (
    SELECT series_id, month(start_time)::INT AS month, 'y' || year(start_time) AS label, avg(value) AS reading
    FROM series WHERE NOT isnan(value) GROUP BY series_id, start_time
)
ON label USING avg(reading)
