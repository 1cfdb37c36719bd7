SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM series JOIN series_curves USING (series_id)
