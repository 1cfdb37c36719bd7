-- uses: hourly_basis
PIVOT (
    SELECT settlement_point, month(hour_start)::INT AS month, 'y' || year(hour_start) AS label, basis
    FROM hourly_basis WHERE settlement_point <> 'HB_NORTH' AND year(hour_start) BETWEEN 2016 AND 2023
)
ON label IN ('y2016', 'y2017', 'y2018', 'y2019', 'y2020', 'y2021', 'y2022', 'y2023') USING avg(basis)
