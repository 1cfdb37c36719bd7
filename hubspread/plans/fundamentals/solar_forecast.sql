SELECT curve_key, reference_date, target_time, value::DOUBLE AS value FROM lake_curves WHERE feed = 'solar_forecast'
