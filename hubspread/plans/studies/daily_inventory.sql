SELECT day, avg(if(isnan(inventory), NULL, inventory)) AS inventory
FROM (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS day FROM gas_inventory
) LEFT JOIN gas_inventory ON report_date = day
GROUP BY day
