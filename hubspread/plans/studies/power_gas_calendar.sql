-- uses: power_gas_basis
SELECT month(day)::INT AS month, 'y' || year(day) AS label, *
FROM (
    SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE AS day
    FROM power_gas_basis
) LEFT JOIN power_gas_basis ON delivery_date = day
