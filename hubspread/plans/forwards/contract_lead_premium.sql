-- uses: forward_quotes_decoded
WITH leads AS (
    SELECT contract, strip, (strip - trade_date)::INT AS lead_days, avg(settlement_price) AS price
    FROM forward_quotes_decoded WHERE contract_type = 'Daily' AND settlement_price IS NOT NULL GROUP BY ALL
),
premiums AS (
    SELECT contract, early.lead_days, early.price - spot.price AS premium
    FROM leads early JOIN leads spot USING (contract, strip) WHERE early.lead_days > 0 AND spot.lead_days = 0
)
SELECT contract, lead_days, count(*) AS strips, avg(premium) AS mean_premium, stddev_samp(premium) AS sd_premium,
       min(premium) AS min_premium, max(premium) AS max_premium
FROM premiums
GROUP BY ALL
