-- uses: series_values, load_zones
SELECT zone, series_id = actual_id AS is_actual, start_time, value, loaded_at
FROM series_values JOIN load_zones ON series_id IN (actual_id, forecast_id)
