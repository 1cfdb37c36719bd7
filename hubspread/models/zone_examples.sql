-- uses: readings
SELECT zone, weather.start_time, weather.reading AS temperature, demand.reading AS actual_load
FROM (
    VALUES ('coast', 1, 110), ('east', 2, 111), ('far_west', 3, 112), ('north', 4, 113),
           ('north_central', 5, 114), ('south_central', 6, 116), ('southern', 7, 115), ('west', 8, 117)
) zones (zone, temperature_id, load_id)
JOIN readings weather ON weather.series_id = temperature_id
JOIN readings demand ON demand.series_id = load_id AND demand.start_time = weather.start_time
