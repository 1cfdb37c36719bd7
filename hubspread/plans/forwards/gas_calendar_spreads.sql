-- uses: gas_nearby_months
SELECT trade_date, prompt_price, second_nearest, third_nearest,
       second_nearest - prompt_price AS nat_gas_basis, third_nearest - prompt_price AS nat_gas_basis_2
FROM gas_nearby_months
