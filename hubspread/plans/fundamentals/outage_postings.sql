SELECT report_date, hour_ending, if(isnan(COLUMNS('.*_mw_.*')), NULL, COLUMNS('.*_mw_.*')) AS "\0", loaded_at
FROM outage_capacity
