-- uses: named_curves
SELECT curve_id, unnest(generate_series(strip, last_delivery, INTERVAL 1 DAY))::DATE AS delivery_date
FROM (SELECT *, if(contract_type = 'Monthly', last_day(strip), strip) AS last_delivery FROM named_curves)
