-- uses: contract_prices
WITH priced AS (SELECT * FROM contract_prices WHERE contract IS NOT NULL AND strip IS NOT NULL AND price IS NOT NULL),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY contract ORDER BY trade_date) AS n FROM priced),
losses AS (
    SELECT contract, today.trade_date, avg(today.price - before.price) AS loss,
           row_number() OVER (PARTITION BY contract ORDER BY today.trade_date) AS n
    FROM numbered today JOIN numbered before USING (contract, strip)
    WHERE before.n = today.n - 1
    GROUP BY contract, today.trade_date
), histories AS (
    SELECT today.contract, today.trade_date, today.loss, past.loss AS past_loss,
           count(past.loss) OVER one_day AS history_days, row_number() OVER (one_day ORDER BY past.loss DESC) AS place
    FROM losses today
    LEFT JOIN losses past ON past.contract = today.contract AND past.n BETWEEN today.n - 250 AND today.n - 1
    WINDOW one_day AS (PARTITION BY today.contract, today.trade_date)
), risks AS (
    SELECT contract, trade_date, loss, history_days,
           min(past_loss) FILTER (history_days >= 20) AS value_at_risk,
           avg(past_loss) FILTER (history_days >= 20) AS expected_shortfall
    FROM histories WHERE place <= greatest(ceil(history_days / 20), 1) GROUP BY ALL
)
SELECT *, loss - value_at_risk > 0.000001 AS breach FROM risks
