-- uses: forward_basis
SELECT * FROM (
    SELECT date_trunc('week', delivery_date)::DATE + 6 AS week_end, avg(COLUMNS(* EXCLUDE (delivery_date)))
    FROM forward_basis WHERE delivery_date BETWEEN DATE '2020-01-01' AND DATE '2023-02-07' GROUP BY week_end
)
WHERE COLUMNS(*) IS NOT NULL AND spot_price < 5000
