-- uses: hourly_outages
SELECT *, resource_total - monthly_mean AS excess
FROM (
    SELECT last_day(hour_start) AS month_end, hour_start, resource_total,
           avg(resource_total) OVER (PARTITION BY last_day(hour_start)) AS monthly_mean
    FROM hourly_outages
)
