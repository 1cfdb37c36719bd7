-- uses: curve_daily_prices
SELECT today.*, later.price AS later_price
FROM curve_daily_prices today
LEFT JOIN curve_daily_prices later ON later.curve_id = today.curve_id AND later.day = today.day + 14
