-- uses: forward_basis, gas_calendar_spreads
SELECT forward_basis.*, nat_gas_basis, nat_gas_basis_2
FROM forward_basis JOIN gas_calendar_spreads ON trade_date = delivery_date
