-- uses: on_peak_daily, gas_heat_rate
SELECT day, north_da, gas_price, north_da - 7 * gas_price AS spark_spread,
       north_da / nullif(gas_price, 0) AS implied_hr, hr, implied_hr - hr AS hr_premium
FROM on_peak_daily JOIN gas_heat_rate ON trade_date = day
WHERE north_da IS NOT NULL AND gas_price IS NOT NULL
