-- uses: weekly_power_gas
SELECT * FROM weekly_power_gas
