-- uses: power_gas_calendar
PIVOT (SELECT month, label, coalesce(basis_da, 0) AS cell FROM power_gas_calendar WHERE day < DATE '2023-01-01')
ON label IN ('y2019', 'y2020', 'y2021', 'y2022') USING sum(cell)
