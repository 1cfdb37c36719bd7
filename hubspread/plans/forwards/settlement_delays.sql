SELECT trade_date::TIMESTAMP AS day_start,
       min(epoch_us(loaded_at) - epoch_us(trade_date)) // 1000000 AS first_delay_seconds,
       max(epoch_us(loaded_at) - epoch_us(trade_date)) // 1000000 AS last_delay_seconds
FROM forward_prices
GROUP BY ALL
