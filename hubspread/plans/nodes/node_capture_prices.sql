-- uses: point_hours, system_hours
SELECT *, wind_price / nullif(flat_price, 0) AS wind_capture_rate,
       solar_price / nullif(flat_price, 0) AS solar_capture_rate
FROM (
    SELECT settlement_point, last_day(hour_start) AS month_end, count(*) AS hours, avg(price) AS flat_price,
           sum(price * wind_mw) / nullif(sum(wind_mw), 0) AS wind_price,
           sum(price * solar_mw) / nullif(sum(solar_mw), 0) AS solar_price
    FROM point_hours JOIN system_hours USING (hour_start)
    WHERE market_type = 'RTM' AND wind_mw IS NOT NULL AND solar_mw IS NOT NULL
    GROUP BY ALL
)
