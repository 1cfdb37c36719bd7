SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM prices LEFT JOIN price_curves USING (curve_id)
