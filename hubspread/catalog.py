"""Registry of the library's queries and jobs, discovered by function signature."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def queries() -> dict[str, Query]:
    """Return all queries and models callable as `query(spark, source)`, keyed by name."""
    return _find("hubspread.plans") | _find("hubspread.models")


def jobs() -> dict[str, Query]:
    """Return all jobs callable as `job(spark, source, output_dir)`, keyed by name."""
    return _find("hubspread.jobs")


def _find(package: str) -> dict[str, Query]:
    registry = {}
    for module in pkgutil.walk_packages(
        importlib.import_module(package).__path__, f"{package}."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if (
                function.__module__ == module.name
                and not name.startswith("_")
                and _is_query_function(function)
            ):
                registry[name] = function
    return registry


def _is_query_function(function: Query) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
