SELECT curve_id, start_time, avg(value) AS price FROM prices WHERE NOT isnan(value) GROUP BY ALL
