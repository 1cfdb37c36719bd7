SELECT *
FROM (SELECT curve_id, start_time, if(isnan(value), NULL, value) AS value, loaded_at FROM prices)
QUALIFY row_number() OVER (PARTITION BY curve_id, start_time ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1
