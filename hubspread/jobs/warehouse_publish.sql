SELECT 'prices' AS table_name, count(*) AS row_count FROM prices
UNION ALL SELECT 'price_curves', count(*) FROM price_curves
UNION ALL SELECT 'series', count(*) FROM series
UNION ALL SELECT 'series_curves', count(*) FROM series_curves
UNION ALL SELECT 'forward_prices', count(*) FROM forward_prices
UNION ALL SELECT 'forward_curves', count(*) FROM forward_curves
UNION ALL SELECT 'forward_lookups', count(*) FROM forward_lookups
UNION ALL SELECT 'contract_imports', count(*) FROM contract_imports
UNION ALL SELECT 'lake_curves', count(*) FROM lake_curves
UNION ALL SELECT 'outage_capacity', count(*) FROM outage_capacity
UNION ALL SELECT 'gas_inventory', count(*) FROM gas_inventory
UNION ALL SELECT 'inventory_workbooks', count(*) FROM inventory_workbooks
