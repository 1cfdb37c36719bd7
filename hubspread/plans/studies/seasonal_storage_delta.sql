-- uses: storage_calendar
PIVOT (SELECT month, label, storage_delta FROM storage_calendar WHERE day < DATE '2023-01-01')
ON label IN ('y2019', 'y2020', 'y2021', 'y2022') USING avg(storage_delta)
