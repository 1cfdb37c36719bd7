-- uses: readings
WITH slotted AS (SELECT *, month(start_time) AS month_number, hour(start_time) AS clock_hour FROM readings),
slots AS (
    SELECT series_id, month_number, clock_hour, avg(reading) AS usual, count(*) AS peers FROM slotted GROUP BY ALL
)
SELECT series_id, start_time, reading, usual, peers, reading - usual AS anomaly
FROM slotted JOIN slots USING (series_id, month_number, clock_hour)
