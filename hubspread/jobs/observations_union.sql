-- uses: observations
SELECT source, curve, count(*) AS row_count, count(value) AS value_count, count(loaded_at) AS loaded_count,
       count(reference_date) AS reference_count, min(start_time) AS first_time, avg(value) AS mean_value
FROM observations
GROUP BY ALL
