-- uses: named_curves
SELECT curve_id, commodity, contract, exchange, contract_imports.contract IS NOT NULL AS listed
FROM named_curves LEFT JOIN contract_imports USING (commodity, contract, exchange)
