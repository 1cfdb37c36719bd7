-- Every futures curve with its six names.
SELECT curve_id, strip, expiration_date,
       (SELECT name FROM forward_lookups WHERE kind = 'hub' AND lookup_id = hub_id) AS hub,
       (SELECT name FROM forward_lookups WHERE kind = 'commodity' AND lookup_id = commodity_id) AS commodity,
       (SELECT name FROM forward_lookups WHERE kind = 'contract' AND lookup_id = contract_id) AS contract,
       (SELECT name FROM forward_lookups WHERE kind = 'contract_type' AND lookup_id = contract_type_id)
           AS contract_type,
       (SELECT name FROM forward_lookups WHERE kind = 'exchange' AND lookup_id = exchange_id) AS exchange,
       (SELECT name FROM forward_lookups WHERE kind = 'product' AND lookup_id = product_id) AS product
FROM forward_curves
