-- uses: gas_price_calendar
WITH point_prices AS (
    SELECT settlement_point, market_type, start_time, avg(value) AS price
    FROM prices JOIN price_curves USING (curve_id)
    WHERE NOT isnan(value) AND settlement_point IS NOT NULL
    GROUP BY ALL
),
aligned AS (
    SELECT rt.settlement_point, rt.start_time, rt.price AS rt_price,
           if(da.start_time >= rt.start_time - INTERVAL 3 HOUR, da.start_time, NULL) AS da_time,
           if(da_time IS NULL, NULL, da.price) AS da_price
    FROM (FROM point_prices WHERE market_type = 'RTM') rt
    ASOF LEFT JOIN (FROM point_prices WHERE market_type = 'DAM') da
      ON rt.settlement_point = da.settlement_point AND rt.start_time >= da.start_time
)
SELECT aligned.*, gas_date, gas_price, da_price - rt_price AS dart, rt_price / nullif(gas_price, 0) AS heat_rate
FROM aligned LEFT JOIN gas_price_calendar ON day = start_time::DATE
