-- uses: forward_short_pnl, gas_heat_rate, renewables_daily, driver_panel, monthly_cumulative_spread
-- uses: weekly_fuel_lead, driver_correlation, term_structure, on_peak_daily, forward_basis, weekly_basis
-- uses: seasonal_basis_mean, seasonal_basis_sum, gas_calendar_spreads, storage_vs_normal, power_gas_basis
-- uses: weekly_power_gas, seasonal_da_basis, seasonal_gas_spread, seasonal_inventory
-- uses: seasonal_storage_delta
SELECT 'forward_short_pnl' AS result_name, count(*) AS row_count FROM forward_short_pnl
UNION ALL SELECT 'gas_heat_rate', count(*) FROM gas_heat_rate
UNION ALL SELECT 'renewables_daily', count(*) FROM renewables_daily
UNION ALL SELECT 'driver_panel', count(*) FROM driver_panel
UNION ALL SELECT 'monthly_cumulative_spread', count(*) FROM monthly_cumulative_spread
UNION ALL SELECT 'weekly_fuel_lead', count(*) FROM weekly_fuel_lead
UNION ALL SELECT 'driver_correlation', count(*) FROM driver_correlation
UNION ALL SELECT 'term_structure', count(*) FROM term_structure
UNION ALL SELECT 'on_peak_daily', count(*) FROM on_peak_daily
UNION ALL SELECT 'forward_basis', count(*) FROM forward_basis
UNION ALL SELECT 'weekly_basis', count(*) FROM weekly_basis
UNION ALL SELECT 'seasonal_basis_mean', count(*) FROM seasonal_basis_mean
UNION ALL SELECT 'seasonal_basis_sum', count(*) FROM seasonal_basis_sum
UNION ALL SELECT 'gas_calendar_spreads', count(*) FROM gas_calendar_spreads
UNION ALL SELECT 'storage_vs_normal', count(*) FROM storage_vs_normal
UNION ALL SELECT 'power_gas_basis', count(*) FROM power_gas_basis
UNION ALL SELECT 'weekly_power_gas', count(*) FROM weekly_power_gas
UNION ALL SELECT 'seasonal_da_basis', count(*) FROM seasonal_da_basis
UNION ALL SELECT 'seasonal_gas_spread', count(*) FROM seasonal_gas_spread
UNION ALL SELECT 'seasonal_inventory', count(*) FROM seasonal_inventory
UNION ALL SELECT 'seasonal_storage_delta', count(*) FROM seasonal_storage_delta
