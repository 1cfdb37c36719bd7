-- uses: weekly_basis
WITH calendar AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 1 DAY))::DATE AS day FROM weekly_basis
)
PIVOT (
    SELECT month(day)::INT AS month, 'y' || year(day) AS label, coalesce(basis_2_1, 0) AS cell
    FROM calendar LEFT JOIN weekly_basis ON week_end = day WHERE day < DATE '2023-01-01'
)
ON label IN ('y2020', 'y2021', 'y2022') USING sum(cell)
