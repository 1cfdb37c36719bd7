-- uses: power_gas_basis
SELECT * FROM (
    SELECT date_trunc('week', delivery_date)::DATE + 6 AS week_end, avg(COLUMNS(* EXCLUDE (delivery_date)))
    FROM power_gas_basis WHERE delivery_date BETWEEN DATE '2018-01-01' AND DATE '2020-02-06' GROUP BY week_end
)
WHERE COLUMNS(*) IS NOT NULL
