"""A small synthetic market dataset covering every known data quality issue in the feeds.

It includes nulls in every nullable column, NaN, zeros, duplicates, revisions, tied load times, misaligned
timestamps, unknown IDs, IDs of the wrong kind, near-miss names, both DST transitions, and skew from one
duplicated row that makes up a third of each fact table.
"""

from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from hubspread import market
from hubspread.sources.schemas import SCHEMAS
from tests.builders import NAN, make_arrow_table, parse_date, serial, make_workbook


def _date_range(start: str, end: str, step: int = 1) -> list[date]:
    return [
        parse_date(start) + timedelta(days)
        for days in range(0, (parse_date(end) - parse_date(start)).days + 1, step)
    ]


# Full days, which include the DST transitions, have prices for every hour; sparse days have only a few hours each.
_FULL_DAYS = [
    parse_date("2020-03-08"),
    parse_date("2020-11-01"),
    parse_date("2021-01-01"),
    parse_date("2022-06-30"),
    parse_date("2022-07-01"),
]
_SPARSE_DAYS = [
    *[date(year, 1, 2) for year in range(2015, 2020)],
    *_date_range("2019-11-25", "2020-02-10"),
    *_date_range("2021-02-08", "2021-02-23", 3),
    *_date_range("2022-08-11", "2022-08-14"),
    *_date_range("2022-12-28", "2023-02-12", 4),
]
_HOURS = [
    datetime.combine(day, time(hour)) for day in _FULL_DAYS for hour in range(24)
] + [
    datetime.combine(day, time(hour)) for day in _SPARSE_DAYS for hour in (5, 6, 21, 22)
]

_REQUIRED_COLUMNS = {
    "prices": {"curve_id", "start_time", "loaded_at"},
    "series": {"series_id", "start_time", "loaded_at"},
    "forward_prices": {"curve_id", "trade_date", "loaded_at"},
    "lake_curves": {"feed"},
    "outage_capacity": {"report_date", "hour_ending", "loaded_at"},
    "contract_imports": set(),
    "gas_inventory": set(),
}


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        **_build_spot_tables(rng),
        **_build_series_tables(rng),
        **_build_forward_tables(rng),
        **_build_other_tables(rng),
    }
    return {
        name: _inject_dirty_data(rng, name, rows) if name in _REQUIRED_COLUMNS else rows
        for name, rows in tables.items()
    }


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _price(rng: Random) -> float:
    return (
        rng.choice([200.0, 900.0, 9000.0])
        if rng.random() < 0.02
        else rng.randint(-40, 240) / 4
    )


def _build_spot_tables(rng: Random) -> dict[str, list[tuple]]:
    points = [
        *market.HUBS,
        "HB_NORTH",
        "HBX",
        "HB",
        "hb_north",
        "HB_WEST ",
        "CAÑADA",
        "\U0001f32c",
        "～",
        None,
    ]
    curve_specs = [
        (point, *spec) for point in points for spec in (("DAM", 60), ("RTM", 15))
    ]
    curve_specs += [
        ("HB_NORTH", *spec)
        for spec in (("RTM", 5), ("RTM", 0), ("DAM", None), ("dam", 60), (None, 60))
    ]
    curve_specs += [("LZ_WEST", "DAM", 7), ("LZ_WEST", "DAM", 2_000_000_000)]
    curves = [(curve_id, *spec) for curve_id, spec in enumerate(curve_specs, start=1)]
    prices = [
        (
            curve_id,
            hour + timedelta(minutes=minute),
            _price(rng),
            hour + timedelta(hours=1),
        )
        for curve_id, _, market_type, _ in [*curves, (2**40, None, "DAM", 60)]
        for hour in _HOURS
        if rng.random() < 0.9
        and (
            market_type != "RTM"
            or 2015 < hour.year
            and hour.date() < parse_date("2023-02-10")
        )
        for minute in ((0, 15, 30, 45) if market_type == "RTM" else (0,))
    ]
    # Add a chain of partially duplicated curves: each shares one full day of prices with the next.
    for i, day in enumerate(_FULL_DAYS):
        curves.append((100 + i, f"TWIN_{9 - i}", "DAM", 60))
        for hour in (hour for hour in _HOURS if hour.date() == day):
            prices += [
                (100 + offset, hour, float(hour.hour + i), hour)
                for offset in (i, i + 1)
            ]
    return {"price_curves": curves, "prices": prices}


def _build_series_tables(rng: Random) -> dict[str, list[tuple]]:
    series_types = {
        **dict.fromkeys(market.TEMPERATURE_FORECASTS, "TemperatureForecast"),
        **dict.fromkeys([*market.LOAD_FORECASTS, 20], "LoadForecast"),
        **dict.fromkeys([*market.LOAD_ACTUALS, 118], "LoadActuals"),
        **dict.fromkeys(market.RENEWABLE_FORECASTS, "WindPowerForecast"),
        **dict.fromkeys(market.RENEWABLE_ACTUALS, "WindPowerActuals"),
        **{
            2: None,
            24: None,
            25: "windpoweractuals",
            42: "WindPowerPotential",
            106: "SolarPowerActuals",
        },
    }
    series = [
        (
            series_id,
            hour,
            rng.randint(360, 440) / 4,
            hour + timedelta(hours=rng.choice([-20, -1, 0, 30])),
        )
        for series_id in [*series_types, 2**40]
        for hour in _HOURS
        for _ in range(2 if series_id in market.SYSTEM_ACTUALS else rng.random() < 0.6)
    ]
    return {
        "series_curves": [
            entry for entry in series_types.items() if entry[0] not in (3, 26)
        ],
        "series": series,
    }


def _build_forward_tables(rng: Random) -> dict[str, list[tuple]]:
    products = {
        "END": ("North", "Power", "END", "Daily", "X", "Weekday"),
        "NED": ("North", "Power", "NED", "Daily", "X", "Weekend"),
        "END ": ("North", "Power", "END ", "Daily", "X", "Näme " * 200),
        "GAS": ("Henry", "Gas", "GAS", "Monthly", "X", "NG LD1 Futures"),
        "gas": ("henry", "Gas", "gas", "Monthly", None, "NG LD1 Futures"),
        "XPR": ("North", "Heat", "XPR", "Monthly", "X", "Heat rate"),
        "XQH": ("West", None, "XQH", "Monthly", "X", "Heat rate"),
    }
    lookup_kinds = [
        name.removesuffix("_id") for name in SCHEMAS["forward_curves"].names[3:]
    ]
    lookups: dict[tuple, int] = {}
    curves, quotes = [], []

    def add_curve(names: tuple, strip: date, trade_dates: list[date]) -> None:
        lookup_ids = [
            lookups.setdefault(entry, len(lookups) + 1)
            for entry in zip(lookup_kinds, names)
        ]
        for copy_index in range(rng.choice([1, 1, 2])):
            curve = [
                len(curves) + 1,
                strip,
                strip - timedelta(rng.choice([0, 0, 3])),
                *lookup_ids,
            ]
            if copy_index:
                col_index = rng.randrange(1, len(curve))
                curve[col_index] = rng.choice([None, 999, 1]) if col_index > 2 else None
            curves.append(tuple(curve))
            quotes.extend(
                (curve[0], day, _price(rng), datetime.combine(day, time(18)))
                for day in trade_dates
            )

    days = sorted([*_FULL_DAYS, *_SPARSE_DAYS])
    for strip in days:
        for contract in ("END", "NED", "END "):
            lead_days = [
                lead for lead in (-1, 0, 1, 4, 7, 14, 28) if rng.random() < 0.95
            ]
            quote_dates = [strip - timedelta(lead) for lead in lead_days]
            add_curve(
                products[contract],
                strip,
                [day for day in quote_dates if day.weekday() < 5 or day.day == 4],
            )
    for month in range(2017 * 12, 2023 * 12 + 6):
        strip = date(month // 12, month % 12 + 1, 1)
        quote_dates = [
            day for day in days if 2 < (strip - day).days < 125 and day.weekday() < 5
        ]
        for contract in ("GAS", "gas", "XPR", "XQH"):
            add_curve(products[contract], strip, quote_dates)
        add_curve(products["GAS"], strip.replace(day=15), quote_dates[:3])
    quotes.append((2**40, parse_date("2024-01-01"), 1.0, datetime(2024, 1, 2)))
    return {
        "forward_lookups": [
            (lookup_id, *entry) for entry, lookup_id in lookups.items()
        ],
        "forward_curves": curves,
        "forward_prices": quotes,
        "contract_imports": [
            (names[1], names[2], names[4])
            for names in products.values()
            if names[2] != "XPR"
        ],
    }


def _build_other_tables(rng: Random) -> dict[str, list[tuple]]:
    lake_rows = []
    for hour in _HOURS:
        for key in [*market.LAKE_HUBS, "P2NOR"]:
            lake_rows += [
                ("settlement", key, None, hour.replace(minute=m), rng.randint(-5, 60))
                for m in (0, 30)
            ]
        for key in [*market.LAKE_WIND_REGIONS, "site"]:
            lake_rows.append(
                ("wind_actual", key, hour.date(), hour, rng.randint(0, 900))
            )
            for feed, lead_days in (
                ("wind_forecast", 0),
                ("wind_forecast", 2),
                ("solar_forecast", 1),
            ):
                lake_rows.append(
                    (
                        feed,
                        key,
                        hour.date() - timedelta(lead_days),
                        hour,
                        rng.randint(0, 900),
                    )
                )
    outages = [
        (
            hour.date(),
            hour_ending,
            *[rng.randint(-4, 900) / 4 for _ in range(12)],
            hour.replace(microsecond=7),
        )
        for hour in _HOURS
        for hour_ending in (hour.hour + 1, rng.choice([0, 1, 25, 26]))
    ]
    fridays = _date_range("2015-04-03", "2023-01-27", 7)
    history = [
        ("Date", "Inventory"),
        *[(serial(day), rng.randint(0, 90)) for day in fridays],
    ]
    workbooks = [
        make_workbook(history),
        make_workbook(history[:60], inline_strings=True),
        make_workbook(history)[:99],
        None,
    ]
    return {
        "lake_curves": lake_rows,
        "outage_capacity": outages,
        "gas_inventory": [
            (day, float(rng.randint(900, 4000)))
            for day in fridays
            if f"{day:%y%m}" != "1702"
        ],
        "inventory_workbooks": [
            (i, "facility.xlsx", workbook) for i, workbook in enumerate(workbooks)
        ],
    }


def _inject_dirty_data(rng: Random, table: str, rows: list[tuple]) -> list[tuple]:
    schema = SCHEMAS[table]

    def corrupt_row(row: tuple) -> tuple:
        values = list(row)
        for col_index in rng.sample(range(len(values)), 2):
            name = schema[col_index].name
            type_name = schema[col_index].dataType.typeName()
            choices = (
                [values[col_index]] if name in _REQUIRED_COLUMNS[table] else [None]
            )
            if type_name == "double":
                choices += [NAN, 0.0, -0.0, _price(rng)]
            elif name == "loaded_at":
                choices += [
                    values[col_index] + timedelta(hours=hours)
                    for hours in (47, 48, 167, 168, 9000)
                ]
            elif type_name == "timestamp_ntz":
                choices += [
                    values[col_index] + timedelta(seconds=seconds)
                    for seconds in (0.000001, 1, 420, 900)
                ]
            values[col_index] = rng.choice(choices)
        return tuple(values)

    dirty_rows = [rows[len(rows) // 50]] * (len(rows) // 2)
    for row in rows:
        is_duplicate_curve = table == "prices" and 100 <= row[0] < 200
        variants = (
            [[row], [row, row]]
            if is_duplicate_curve
            else [[row]] * 12
            + [[row, row], [row, corrupt_row(row)], [corrupt_row(row)]]
        )
        dirty_rows += rng.choice(variants)
    rng.shuffle(dirty_rows)
    return dirty_rows
