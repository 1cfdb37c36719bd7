"""Names and ids for the Texas power market and its gas benchmark, used as query defaults."""

from typing import NamedTuple


class SpotMarket(NamedTuple):
    """A spot market's identifiers in the price catalogue, and the short name used in column names."""

    market_type: str
    interval_minutes: int
    short_name: str


MW_PER_GW = 1000

# Number of years averaged into a seasonal normal.
NORMAL_YEARS = 5

DAY_AHEAD = SpotMarket("DAM", 60, "da")
REAL_TIME = SpotMarket("RTM", 15, "rt")

# The four trading hubs by settlement point, and the LIKE pattern that matches every hub.
HUBS = {
    "HB_NORTH": "north",
    "HB_WEST": "west",
    "HB_SOUTH": "south",
    "HB_HOUSTON": "houston",
}
NORTH_HUB = "HB_NORTH"
HUB_PATTERN = "HB_%"

# Curve keys of the data lake's settlement and wind feeds.
LAKE_HUBS = {
    "p1hou": "HB_Houston",
    "p2nor": "HB_North",
    "p3sou": "HB_South",
    "p4wes": "HB_West",
}
LAKE_WIND_REGIONS = {
    "w1nor": "HB_North",
    "w2sou": "HB_South",
    "w3wes": "HB_West",
    "w4tot": "Total",
}

# The benchmark curve of each data lake feed: the north hub for prices, the system total for generation.
LAKE_BENCHMARKS = {
    "settlement": "p2nor",
    "wind_actual": "w4tot",
    "wind_forecast": "w4tot",
    "solar_forecast": "s1tot",
}

# Series ids of the temperature forecasts, by weather zone.
TEMPERATURE_FORECASTS = {
    1: "coast",
    2: "east",
    3: "far_west",
    4: "north",
    5: "north_central",
    6: "south_central",
    7: "southern",
    8: "west",
}

# Series ids of the load forecasts. By desk convention the north load zone (9) and the north weather
# zone (16) share a column, which therefore holds the mean of both.
LOAD_FORECASTS = {
    9: "north",
    10: "south",
    11: "west",
    12: "houston",
    13: "coast",
    14: "east",
    15: "far_west",
    16: "north",
    17: "north_central",
    18: "south_central",
    19: "southern",
    21: "system",
}

# Series ids of actual load: eight weather zones (wz), four load zones and the system total.
LOAD_ACTUALS = {
    110: "wz_coast",
    111: "wz_east",
    112: "wz_far_west",
    113: "wz_north",
    114: "wz_north_central",
    115: "wz_southern",
    116: "wz_south_central",
    117: "wz_west",
    119: "north",
    120: "south",
    121: "west",
    122: "houston",
    123: "total",
}


class LoadZone(NamedTuple):
    """The actual and forecast series ids used to evaluate a zone's load forecast."""

    actual_id: int
    forecast_id: int


LOAD_ZONES = {
    "north": LoadZone(119, 9),
    "houston": LoadZone(122, 12),
    "west": LoadZone(121, 11),
    "far_west": LoadZone(112, 15),
    "south": LoadZone(120, 10),
    "total": LoadZone(123, 21),
}

# Series ids of forecast and actual wind and solar generation, by region.
RENEWABLE_FORECASTS = {
    32: "panhandle",
    33: "panhandle",
    35: "coastal",
    36: "coastal",
    38: "south",
    39: "south",
    41: "west",
    42: "west",
    44: "north",
    45: "north",
    108: "system_wide",
    109: "system_wide",
}
RENEWABLE_ACTUALS = {
    22: "system_wide",
    23: "panhandle",
    24: "coastal",
    25: "south",
    26: "west",
    27: "north",
    46: "system_wide_1",
    106: "system_wide",
}

# Series types of actual generation, by fuel.
RENEWABLE_FUELS = {"WindPowerActuals": "wind", "SolarPowerActuals": "solar"}

# Series ids of system-wide actual load, wind and solar.
SYSTEM_ACTUALS = {123: "load_mw", 22: "wind_mw", 106: "solar_mw"}

# Exchange codes of the benchmark futures. Gas is identified by product and hub instead.
NORTH_POWER_CONTRACTS = ("END", "NED", "FSP", "TPO", "XPC", "XPD")
WEEKDAY_POWER = "END"
WEEKEND_POWER = "NED"
NORTH_HEAT_RATE = "XPR"
WEST_HEAT_RATE = "XQH"
BENCHMARK_GAS = {"product": "NG LD1 Futures", "hub": "Henry"}

# Constant columns that tag the published forward curves.
GAS_CURVE_TAGS = {"curve_source": "ICE-NGX", "market": "HENRYHUB", "lbl": "Current"}
POWER_CURVE_TAGS = {"curve_source": "ICE-NGX", "market": "ERCOT", "lbl": "Current"}

# An outage posting has one MW column for each category and zone.
OUTAGE_CATEGORIES = ("resource", "renewable", "new_equip")
OUTAGE_ZONES = ("south", "north", "west", "houston")
