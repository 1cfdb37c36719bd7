-- uses: lake_settlements
SELECT target_time,
       avg(value) FILTER (hub = 'HB_Houston') AS houston,
       avg(value) FILTER (hub = 'HB_North') AS north,
       avg(value) FILTER (hub = 'HB_South') AS south,
       avg(value) FILTER (hub = 'HB_West') AS west
FROM lake_settlements
WHERE target_time IS NOT NULL AND value IS NOT NULL
GROUP BY target_time
