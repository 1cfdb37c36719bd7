-- uses: outage_totals
WITH hours AS (
    SELECT replace(name, 'resource_mw_', '') AS zone, start_time, avg(mw) AS outage_mw
    FROM (UNPIVOT (SELECT start_time, COLUMNS('resource_mw_') FROM outage_totals)
          ON COLUMNS('resource_mw_') INTO NAME name VALUE mw)
    GROUP BY ALL
),
high AS (FROM hours QUALIFY outage_mw - 1.25 * avg(outage_mw) OVER (PARTITION BY zone) > 0.000001)
SELECT zone, min(start_time) AS spell_start, max(start_time) + INTERVAL 1 HOUR AS spell_end,
       max(outage_mw) AS peak_outage_mw
FROM (SELECT *, start_time - to_hours(row_number() OVER (PARTITION BY zone ORDER BY start_time)) AS spell FROM high)
GROUP BY zone, spell
