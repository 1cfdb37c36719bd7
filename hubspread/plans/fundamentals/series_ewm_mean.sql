-- A span of 15 rows shrinks a weight by 7/8 a row, which leaves less than 1e-14 of it after 250.
WITH numbered AS (
    SELECT series_id, start_time, avg(value) AS reading,
           list(avg(value)) OVER (PARTITION BY series_id ORDER BY start_time ROWS 250 PRECEDING) AS recent
    FROM series WHERE NOT isnan(value) GROUP BY series_id, start_time
)
SELECT series_id, start_time, reading,
       list_sum([past * pow(0.875, len(recent) - place) FOR past, place IN recent])
           * 0.125 / (1 - pow(0.875, len(recent))) AS ewm_mean
FROM numbered
