-- uses: panel_with_fuel_leads
SELECT *, sum(spread) OVER (ORDER BY week_end) AS cumulative_spread
FROM (
    SELECT date_trunc('week', delivery_date)::DATE + 6 AS week_end, avg(COLUMNS(* EXCLUDE (delivery_date)))
    FROM panel_with_fuel_leads GROUP BY week_end
)
WHERE COLUMNS(*) IS NOT NULL AND week_end > DATE '2019-12-01'
