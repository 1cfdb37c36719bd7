-- uses: market_prices
WITH RECURSIVE days AS (
    SELECT settlement_point, list((start_time, value) ORDER BY start_time, value) AS pairs
    FROM (
        SELECT DISTINCT settlement_point, start_time, value FROM market_prices
        WHERE market_type = 'DAM' AND settlement_point IS NOT NULL
    )
    GROUP BY settlement_point, start_time::DATE
),
links AS (
    SELECT DISTINCT a.settlement_point AS near, b.settlement_point AS far
    FROM days a JOIN days b USING (pairs) WHERE len(pairs) >= 20
),
reach AS (
    SELECT settlement_point, settlement_point AS reached FROM days
    UNION
    SELECT settlement_point, far FROM reach JOIN links ON near = reached
)
SELECT settlement_point, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
