-- uses: driver_panel
SELECT *, lead(gas_price, 14) OVER history AS lead_gas, lead(hr, 14) OVER history AS lead_hr
FROM driver_panel
WINDOW history AS (ORDER BY delivery_date)
