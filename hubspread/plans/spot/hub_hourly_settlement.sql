-- uses: lake_settlements
SELECT hub, target_time::DATE AS day, (hour(target_time) + 1)::INT AS hour_ending, avg(value) AS settlement
FROM lake_settlements
WHERE target_time > TIMESTAMP '2021-01-01'
GROUP BY ALL
