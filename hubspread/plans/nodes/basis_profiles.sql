-- uses: hourly_basis
SELECT settlement_point, list(basis ORDER BY clock_hour) AS profile
FROM (SELECT settlement_point, hour(hour_start) AS clock_hour, avg(basis) AS basis FROM hourly_basis GROUP BY ALL)
GROUP BY settlement_point
HAVING count(*) = 24
