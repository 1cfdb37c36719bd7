WITH loads AS (
    SELECT curve_id, start_time, loaded_at, max(value) FILTER (NOT isnan(value)) AS value FROM prices GROUP BY ALL
), changes AS (
    SELECT this.*
    FROM loads this ASOF LEFT JOIN loads before
      ON this.curve_id = before.curve_id AND this.start_time = before.start_time AND this.loaded_at > before.loaded_at
    WHERE before.loaded_at IS NULL OR this.value IS DISTINCT FROM before.value
)
SELECT curve_id, start_time, (count(*) OVER history)::INT AS version, value,
       loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY curve_id, start_time ORDER BY loaded_at)
