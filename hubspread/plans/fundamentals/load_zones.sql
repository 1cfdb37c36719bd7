-- The actual and the forecast series of each compared zone.
SELECT * FROM (
    VALUES ('north', 119, 9), ('houston', 122, 12), ('west', 121, 11),
           ('far_west', 112, 15), ('south', 120, 10), ('total', 123, 21)
) zones (zone, actual_id, forecast_id)
