-- uses: price_spike_episodes
WITH spikes AS (SELECT first_time, last_time + INTERVAL 15 MINUTE AS end_time FROM price_spike_episodes),
counted AS (
    SELECT edge, count(first_time) AS curves
    FROM (SELECT first_time AS edge FROM spikes UNION SELECT end_time FROM spikes)
    LEFT JOIN spikes ON first_time <= edge AND edge < end_time
    GROUP BY edge
),
changes AS (SELECT * FROM counted QUALIFY curves IS DISTINCT FROM lag(curves) OVER (ORDER BY edge))
SELECT edge AS start_time, lead(edge) OVER (ORDER BY edge) AS end_time, curves FROM changes QUALIFY curves > 0
