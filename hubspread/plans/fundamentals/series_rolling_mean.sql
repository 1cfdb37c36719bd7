SELECT *,
       CASE WHEN count(reading) OVER recent = 15 THEN avg(reading) OVER recent END AS mean_15,
       CASE WHEN reading IS NOT NULL THEN sum(reading) OVER history END AS running_total
FROM (SELECT series_id, start_time, avg(if(isnan(value), NULL, value)) AS reading FROM series GROUP BY ALL)
WINDOW recent AS (PARTITION BY series_id ORDER BY start_time ROWS 14 PRECEDING),
       history AS (PARTITION BY series_id ORDER BY start_time)
