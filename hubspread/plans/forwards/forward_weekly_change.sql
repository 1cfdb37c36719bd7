-- uses: curve_days
SELECT today.*, earlier.price AS earlier_price, today.price - earlier.price AS price_change
FROM curve_days today
JOIN curve_days earlier ON earlier.curve_id = today.curve_id AND earlier.trade_date = today.trade_date - 7
