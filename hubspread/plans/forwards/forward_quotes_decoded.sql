-- uses: named_curves
SELECT curve_id, trade_date, strip, expiration_date,
       if(isnan(settlement_price), NULL, settlement_price) AS settlement_price,
       named_curves.* EXCLUDE (curve_id, strip, expiration_date)
FROM forward_prices LEFT JOIN named_curves USING (curve_id)
