-- uses: price_spike_episodes, outage_spells
WITH spikes AS (SELECT *, last_time + INTERVAL 15 MINUTE AS end_time FROM price_spike_episodes),
high_hours AS (
    SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, count(*) AS zones
    FROM (SELECT unnest(range(spell_start, spell_end, INTERVAL 1 HOUR)) AS hour_start FROM outage_spells)
    GROUP BY hour_start
),
episodes AS (
    SELECT curve_id, first_time, peak_price, datediff('microsecond', first_time, end_time) / 60e6 AS minutes,
           coalesce(sum(datediff('microsecond', greatest(first_time, hour_start), least(end_time, hour_end)))
                    FILTER (zones IS NOT NULL), 0) / 60e6 AS outage_minutes,
           coalesce(max(zones), 0) AS most_zones
    FROM spikes LEFT JOIN high_hours ON first_time < hour_end AND hour_start < end_time
    GROUP BY curve_id, first_time, end_time, peak_price
)
SELECT *, outage_minutes / minutes AS outage_share FROM episodes
