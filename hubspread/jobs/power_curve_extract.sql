-- uses: power_settlements
SELECT * FROM power_settlements
