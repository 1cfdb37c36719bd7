-- uses: storage_calendar
PIVOT (SELECT month, label, inventory FROM storage_calendar WHERE day < DATE '2023-02-01')
ON label IN ('y2019', 'y2020', 'y2021', 'y2022', 'y2023') USING avg(inventory)
