WITH reports AS (
    SELECT report_date, avg(inventory) AS inventory
    FROM gas_inventory WHERE report_date IS NOT NULL AND NOT isnan(inventory) GROUP BY ALL
)
SELECT *, inventory - (
    SELECT earlier.inventory FROM reports earlier
    WHERE this.report_date - earlier.report_date BETWEEN 357 AND 371
    ORDER BY abs(this.report_date - earlier.report_date - 364), earlier.report_date LIMIT 1
) AS yearly_change
FROM reports this
