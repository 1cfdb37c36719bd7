-- uses: storage_vs_normal
SELECT * FROM storage_vs_normal WHERE trade_date BETWEEN DATE '2018-01-01' AND DATE '2020-02-06'
