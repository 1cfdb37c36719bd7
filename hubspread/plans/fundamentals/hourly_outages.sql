-- uses: outage_totals
SELECT start_time AS hour_start, avg(COLUMNS('_total$')) FROM outage_totals GROUP BY start_time
