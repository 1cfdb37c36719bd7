-- uses: weekly_basis
PIVOT (
    SELECT month(week_end)::INT AS month, 'y' || year(week_end) AS label, avg(basis) AS cell
    FROM weekly_basis WHERE week_end < DATE '2023-01-01' GROUP BY ALL HAVING avg(basis_2_1) < 5000
)
ON label IN ('y2020', 'y2021', 'y2022') USING max(cell)
