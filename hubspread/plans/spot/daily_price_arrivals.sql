SELECT loaded_at::DATE AS day, year(loaded_at)::INT AS year, month(loaded_at)::INT AS month,
       count(*) AS row_count
FROM prices
GROUP BY ALL
