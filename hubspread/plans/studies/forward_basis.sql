-- uses: forward_ladder, on_peak_daily
SELECT forward_ladder.*, north_da, second_week - spot_price AS basis, second_week - first_week AS basis_2_1,
       second_week - north_da AS basis_da
FROM forward_ladder JOIN on_peak_daily ON day = delivery_date
WHERE delivery_date - 14 > DATE '2018-01-01'
