-- uses: daily_inventory, gas_nearby_months
WITH months AS (SELECT last_day(day) AS month_end, avg(inventory) AS inventory FROM daily_inventory GROUP BY ALL),
normals AS (
    SELECT this.month_end, CASE WHEN count(past.inventory) = 5 THEN avg(past.inventory) END AS normal
    FROM months this JOIN months past
      ON month(past.month_end) = month(this.month_end) AND year(this.month_end) - year(past.month_end) BETWEEN 0 AND 4
    WHERE this.month_end BETWEEN DATE '2018-01-01' AND DATE '2025-01-31'
    GROUP BY this.month_end
),
days AS (
    SELECT trade_date, inventory,
           (SELECT arg_min(normal, month_end) FROM normals WHERE month_end >= trade_date) AS five_year_mean
    FROM gas_nearby_months JOIN daily_inventory ON day = trade_date
    WHERE trade_date BETWEEN (SELECT min(month_end) FROM normals) AND (SELECT max(month_end) FROM normals)
)
SELECT *, inventory - five_year_mean AS storage_delta FROM days
