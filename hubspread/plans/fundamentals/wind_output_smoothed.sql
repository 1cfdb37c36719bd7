-- uses: wind_hours
SELECT *, CASE WHEN count(*) OVER recent = 15 THEN avg(mwh) OVER recent END AS trailing_mean
FROM wind_hours
WINDOW recent AS (PARTITION BY curve_key ORDER BY hour_start ROWS 14 PRECEDING)
