"""Run the market's queries, jobs and streams from the command line."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hubspread import catalog
from hubspread.jobs.outage_reports import ingest_outage_reports
from hubspread.operators.resample import Grain, grain_named
from hubspread.plans.studies.strategy import Strategy
from hubspread.session import build_session
from hubspread.sources.schemas import SchemaError
from hubspread.sources.sinks import write_extract, write_table
from hubspread.sources.tables import read_table
from hubspread.sources.warehouse import open_warehouse
from hubspread.streaming.base import FILES_PER_BATCH, read_stream
from hubspread.streaming.gaps import PriceGaps
from hubspread.streaming.prices import HourlyPrices, LatestMarks, NodeDart
from hubspread.streaming.series import LoadErrorAlerts, SeriesObservations
from hubspread.streaming.spikes import SpikeEpisodes

STREAMS = {
    "hourly_prices": HourlyPrices,
    "node_dart": NodeDart,
    "price_gaps": PriceGaps,
    "spike_episodes": SpikeEpisodes,
    "latest_marks": LatestMarks,
    "series_observations": SeriesObservations,
    "load_error_alerts": LoadErrorAlerts,
}

# Keyword-only parameters with defaults of these types become CLI options of the same name, as do boolean flags
# and optional dates.
_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    Grain: grain_named,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in the active Spark session, creating one if needed."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except SchemaError as error:
        raise SystemExit(f"hubspread: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hubspread", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    query = commands.add_parser("query", help="show or store the result of a query")
    for subparser in _add_subcommands(query, catalog.queries(), _run_query):
        _add_batch_options(subparser)
        subparser.add_argument(
            "--output", help="store the result in this folder instead of showing it"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="store CSV instead of Parquet"
        )

    job = commands.add_parser("job", help="run a job that stores tables")
    for subparser in _add_subcommands(
        job, catalog.jobs() | {"ingest_outage_reports": ingest_outage_reports}, _run_job
    ):
        _add_batch_options(subparser)
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )

    stream = commands.add_parser(
        "stream", help="keep tables current from files as they land"
    )
    for subparser in _add_subcommands(stream, STREAMS, _run_stream):
        subparser.add_argument("landing", help="folder in which the Parquet files land")
        subparser.add_argument(
            "--output", required=True, help="folder for the tables and the checkpoint"
        )
        run_mode = subparser.add_mutually_exclusive_group()
        run_mode.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
        run_mode.add_argument(
            "--snapshot",
            metavar="NAME",
            help="once caught up, store the result as this plain table",
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="default: %(default)s",
        )
        if _needs_catalogue(subparser.get_default("target")):
            subparser.add_argument(
                "--source", required=True, help="folder that holds the price catalogue"
            )
    return parser


def _add_subcommands(
    parser: argparse.ArgumentParser, targets: Mapping[str, Callable], handler: Callable
) -> Iterator[argparse.ArgumentParser]:
    """Yield a subparser for each target, using its docstring as help text and its keyword parameters as options."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, target in sorted(targets.items()):
        description = inspect.getdoc(target)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler, target=target)
        for param_name, default in _get_configurable_defaults(target).items():
            flag = "--" + param_name.replace("_", "-")
            if isinstance(default, bool):
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            elif default is None:
                subparser.add_argument(flag, type=date.fromisoformat)
            else:
                subparser.add_argument(
                    flag,
                    type=_PARSERS[type(default)],
                    default=default,
                    help="default: %(default)s",
                )
        yield subparser


def _add_batch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="folder that holds the input")
    parser.add_argument(
        "--warehouse",
        action="store_true",
        help="the source is the output of warehouse_publish",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )


def _get_configurable_defaults(target: Callable) -> dict[str, object]:
    parameters = inspect.signature(target).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    if "strategy" in defaults:
        defaults |= dataclasses.asdict(defaults["strategy"])
    optional_dates = {
        param.name: param.default
        for param in parameters
        if param.annotation == date | None
    }
    return {
        name: value
        for name, value in defaults.items()
        if type(value) in (bool, *_PARSERS)
    } | optional_dates


def _get_target_kwargs(arguments: argparse.Namespace) -> dict[str, object]:
    kwargs = {
        name: getattr(arguments, name)
        for name in _get_configurable_defaults(arguments.target)
    }
    if "strategy" in inspect.signature(arguments.target).parameters:
        strategy_kwargs = {
            field.name: kwargs.pop(field.name) for field in dataclasses.fields(Strategy)
        }
        kwargs["strategy"] = Strategy(**strategy_kwargs)
    return kwargs


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = _call_target(spark, arguments)
    if arguments.output:
        write = write_extract if arguments.csv else write_table
        write(result, arguments.output, arguments.target.__name__)
    else:
        result.show(arguments.show, truncate=False)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _call_target(spark, arguments, arguments.output).show(
        arguments.show, truncate=False
    )


def _call_target(
    spark: SparkSession, arguments: argparse.Namespace, *output_dir: str
) -> DataFrame:
    source = (
        open_warehouse(spark, arguments.source)
        if arguments.warehouse
        else arguments.source
    )
    return arguments.target(spark, source, *output_dir, **_get_target_kwargs(arguments))


def _needs_catalogue(stream_cls: Callable) -> bool:
    return "curves" in inspect.signature(stream_cls).parameters


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    static_tables = (
        [read_table(spark, arguments.source, "price_curves")]
        if _needs_catalogue(arguments.target)
        else []
    )
    job = arguments.target(
        spark, arguments.output, *static_tables, **_get_target_kwargs(arguments)
    )
    stream = read_stream(
        spark, arguments.landing, job.input_table, arguments.files_per_batch
    )
    if arguments.every:
        job.start(stream, processingTime=arguments.every).awaitTermination()
        return
    result = job.catch_up(stream)
    if arguments.snapshot:
        write_table(result, arguments.output, arguments.snapshot)
