"""The whole research run: every study, stored as a table, resumable after a stop."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hubspread.plans.forwards.gas import gas_calendar_spreads, gas_heat_rate
from hubspread.plans.forwards.power import term_structure
from hubspread.plans.fundamentals.renewables import renewables_daily
from hubspread.plans.spot.hubs import on_peak_daily
from hubspread.plans.studies import basis, panel, storage
from hubspread.plans.studies.strategy import forward_short_pnl
from hubspread.sources.sinks import (
    current_version_dir,
    has_committed_version,
    write_table,
)
from hubspread.sources.tables import Source, validate_table_schemas
from hubspread.sources.workspace import new_scratch_path

Study = Callable[..., DataFrame]

INPUT_TABLES = (
    "prices",
    "price_curves",
    "series",
    "series_curves",
    "forward_prices",
    "forward_curves",
    "forward_lookups",
    "gas_inventory",
)

# Each study with the earlier ones that it takes as keyword arguments. Those are read from their stored
# tables, so the run scans the prices and the series only once.
STUDIES: Mapping[Study, Mapping[str, Study]] = {
    on_peak_daily: {},
    renewables_daily: {},
    gas_calendar_spreads: {},
    gas_heat_rate: {},
    term_structure: {},
    storage.storage_vs_normal: {"gas": gas_calendar_spreads},
    forward_short_pnl: {"on_peak": on_peak_daily},
    basis.forward_basis: {"on_peak": on_peak_daily},
    storage.seasonal_inventory: {"storage": storage.storage_vs_normal},
    storage.seasonal_storage_delta: {"storage": storage.storage_vs_normal},
    storage.storage_in_period: {"storage": storage.storage_vs_normal},
    panel.driver_panel: {
        "margins": forward_short_pnl,
        "renewables": renewables_daily,
        "fuel": gas_heat_rate,
    },
    basis.weekly_basis: {"basis": basis.forward_basis},
    basis.power_gas_basis: {"basis": basis.forward_basis, "gas": gas_calendar_spreads},
    panel.monthly_cumulative_spread: {"panel": panel.driver_panel},
    panel.weekly_fuel_lead: {"panel": panel.driver_panel},
    panel.driver_correlation: {"panel": panel.driver_panel},
    basis.seasonal_basis_mean: {"weekly": basis.weekly_basis},
    basis.seasonal_basis_sum: {"weekly": basis.weekly_basis},
    basis.weekly_power_gas: {"power_gas": basis.power_gas_basis},
    basis.seasonal_da_basis: {"power_gas": basis.power_gas_basis},
    basis.seasonal_gas_spread: {"power_gas": basis.power_gas_basis},
}

# Stored as the companion of `weekly_power_gas`, and not reported as a result of its own.
_SIDE_TABLES = {storage.storage_in_period}


def research_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    concurrency: int = 8
) -> DataFrame:
    """Store every study under its own name and return each `result_name` with its stored `row_count`.

    Running again on the same folder computes only the tables that are unfinished; for a run on newer inputs, use
    a new folder.
    """
    output_dir = output_dir or new_scratch_path(spark, "research")
    validate_table_schemas(spark, source, INPUT_TABLES)
    tables: dict[Study, Future[DataFrame]] = {}

    def store(study: Study) -> DataFrame:
        name = study.__name__
        if has_committed_version(spark, output_dir, name):
            return spark.read.parquet(current_version_dir(spark, output_dir, name))
        inputs = {
            keyword: tables[earlier].result()
            for keyword, earlier in STUDIES[study].items()
        }
        return write_table(study(spark, source, **inputs), output_dir, name)

    with ThreadPoolExecutor(concurrency) as pool:
        for study in STUDIES:
            tables[study] = pool.submit(inheritable_thread_target(spark)(store), study)
    counts = [
        table.result().agg(
            lit(study.__name__).alias("result_name"), count("*").alias("row_count")
        )
        for study, table in tables.items()
        if study not in _SIDE_TABLES
    ]
    return reduce(DataFrame.union, counts)
