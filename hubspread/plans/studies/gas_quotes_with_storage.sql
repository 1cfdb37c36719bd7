-- uses: gas_forward_curve, storage_yearly_change
SELECT curve_id, trade_date, strip, settlement_price, report_date, inventory, yearly_change
FROM gas_forward_curve LEFT JOIN LATERAL (
    FROM storage_yearly_change WHERE trade_date - report_date BETWEEN 6 AND 20 ORDER BY report_date DESC LIMIT 1
) ON true
