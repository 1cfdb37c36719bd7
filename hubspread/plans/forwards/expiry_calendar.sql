-- uses: named_curves
SELECT curve_id, strip, expiration_date, contract FROM named_curves
ORDER BY expiration_date NULLS LAST, curve_id
