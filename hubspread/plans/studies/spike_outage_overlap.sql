-- uses: price_spike_episodes, outage_spells
SELECT curve_id, first_time, zone, spell_start, spell_end,
       datediff('microsecond', greatest(first_time, spell_start), least(last_time + INTERVAL 15 MINUTE, spell_end))
           / 60e6 AS overlap_minutes,
       peak_price, peak_outage_mw
FROM price_spike_episodes JOIN outage_spells
  ON first_time < spell_end AND spell_start < last_time + INTERVAL 15 MINUTE
