-- uses: forward_short_pnl, renewables_daily, gas_heat_rate
SELECT delivery_date, north_dart, spread, wind_rt, wind_ma15, solar_rt, solar_ma15, gas_price, hr,
       wind_rt + solar_rt AS total_inter
FROM forward_short_pnl JOIN renewables_daily ON day = delivery_date JOIN gas_heat_rate ON trade_date = delivery_date
