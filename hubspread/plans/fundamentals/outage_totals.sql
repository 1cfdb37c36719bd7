-- uses: outage_postings
SELECT report_date + to_hours(hour_ending::BIGINT - 1) AS start_time, hour_ending,
       resource_mw_south + resource_mw_north + resource_mw_west + resource_mw_houston AS resource_total,
       renewable_mw_south + renewable_mw_north + renewable_mw_west + renewable_mw_houston AS renewable_total,
       new_equip_mw_south + new_equip_mw_north + new_equip_mw_west + new_equip_mw_houston AS new_equip_total,
       resource_mw_houston, resource_mw_north, resource_mw_south, resource_mw_west,
       renewable_mw_houston, renewable_mw_north, renewable_mw_south, renewable_mw_west,
       new_equip_mw_houston, new_equip_mw_north, new_equip_mw_south, new_equip_mw_west
FROM outage_postings
