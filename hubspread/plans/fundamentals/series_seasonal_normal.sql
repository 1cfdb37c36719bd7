-- uses: readings
WITH months AS (
    SELECT series_id, last_day(start_time) AS month_end, avg(reading) AS monthly_mean FROM readings GROUP BY ALL
)
SELECT this.series_id, this.month_end, this.monthly_mean,
       CASE WHEN count(*) = 5 THEN avg(past.monthly_mean) END AS five_year_mean,
       this.monthly_mean - five_year_mean AS delta
FROM months this JOIN months past
  ON past.series_id = this.series_id AND month(past.month_end) = month(this.month_end)
 AND year(this.month_end) - year(past.month_end) BETWEEN 0 AND 4
GROUP BY this.series_id, this.month_end, this.monthly_mean
