-- uses: monthly_dart
SELECT month_end,
       row_number() OVER (PARTITION BY month_end ORDER BY round(mean_dart, 6) DESC, settlement_point)::INT AS place,
       settlement_point, hours, mean_dart
FROM monthly_dart
QUALIFY place <= 10
