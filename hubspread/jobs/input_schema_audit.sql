-- uses: outage_postings
WITH clean_prices AS (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM prices),
clean_series AS (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM series),
clean_inventory AS (SELECT * REPLACE (if(isnan(inventory), NULL, inventory) AS inventory) FROM gas_inventory),
clean_settlements AS (
    SELECT * REPLACE (if(isnan(settlement_price), NULL, settlement_price) AS settlement_price) FROM forward_prices
), present AS (
    SELECT 'prices' AS table_name, * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM clean_prices) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'price_curves', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM price_curves) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'series', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM clean_series) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'series_curves', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM series_curves) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'forward_prices', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM clean_settlements) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'forward_curves', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM forward_curves) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'forward_lookups', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM forward_lookups) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'contract_imports', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM contract_imports) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'lake_curves', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM lake_curves) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'outage_capacity', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM outage_postings) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'gas_inventory', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM clean_inventory) ON COLUMNS(* EXCLUDE row_count))
    UNION ALL SELECT 'inventory_workbooks', * FROM (UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(*)) FROM inventory_workbooks) ON COLUMNS(* EXCLUDE row_count))
), curve_ids AS (
    UNPIVOT (SELECT hub_id, commodity_id, contract_id, contract_type_id, exchange_id, product_id FROM forward_curves)
    ON COLUMNS(*)
), unknown AS (
    SELECT 'prices' AS table_name, 'curve_id' AS name, count(curve_id) AS unknown_count
    FROM prices ANTI JOIN price_curves USING (curve_id)
    UNION ALL
    SELECT 'series', 'series_id', count(series_id) FROM series ANTI JOIN series_curves USING (series_id)
    UNION ALL
    SELECT 'forward_prices', 'curve_id', count(curve_id) FROM forward_prices ANTI JOIN forward_curves USING (curve_id)
    UNION ALL
    SELECT 'forward_curves', wanted || '_id', (
        SELECT count(*) FROM curve_ids
        WHERE name = wanted || '_id' AND value NOT IN (SELECT lookup_id FROM forward_lookups WHERE kind = wanted))
    FROM unnest(['hub', 'commodity', 'contract', 'contract_type', 'exchange', 'product']) AS kinds(wanted)
)
SELECT table_name, name AS column_name, row_count, row_count - value AS missing_count, unknown_count
FROM present LEFT JOIN unknown USING (table_name, name)
