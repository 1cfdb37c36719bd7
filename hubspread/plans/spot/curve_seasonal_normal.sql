-- uses: catalogued_prices
WITH months AS (
    SELECT curve_id, last_day(start_time) AS month_end, avg(value) AS price FROM catalogued_prices GROUP BY ALL
)
SELECT this.curve_id, this.month_end, this.price,
       CASE WHEN count(past.price) = 5 THEN avg(past.price) END AS five_year_mean
FROM months this JOIN months past
  ON past.curve_id = this.curve_id AND month(past.month_end) = month(this.month_end)
 AND year(this.month_end) - year(past.month_end) BETWEEN 0 AND 4
GROUP BY ALL
