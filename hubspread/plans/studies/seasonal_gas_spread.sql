-- uses: power_gas_calendar
PIVOT (SELECT month, label, nat_gas_basis_2 FROM power_gas_calendar WHERE day < DATE '2023-01-01')
ON label IN ('y2019', 'y2020', 'y2021', 'y2022') USING avg(nat_gas_basis_2)
