WITH zones AS (
    SELECT zone, unnest(ids) AS series_id FROM (
        VALUES ('coast', [1, 13]), ('east', [2, 14]), ('far_west', [3, 15]), ('north', [4, 9, 16, 27, 44, 45]),
               ('north_central', [5, 17]), ('south_central', [6, 18]), ('southern', [7, 19]),
               ('west', [8, 11, 26, 41, 42, 121]), ('south', [10, 25, 38, 39, 120]), ('houston', [12, 122]),
               ('system', [21]), ('system_wide', [22, 106, 108, 109]), ('panhandle', [23, 32, 33]),
               ('coastal', [24, 35, 36]), ('system_wide_1', [46]), ('wz_coast', [110]), ('wz_east', [111]),
               ('wz_far_west', [112]), ('wz_north', [113]), ('wz_north_central', [114]),
               ('wz_southern', [115]), ('wz_south_central', [116]), ('wz_west', [117]), ('north', [119]),
               ('total', [123])
    ) listed (zone, ids)
)
SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM series LEFT JOIN zones USING (series_id)
