"""Aggregate expressions. Each has a fixed-size buffer, so Spark applies partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from hubspread.functions.columns import ColumnOrName, as_column

# Means of equal prices can differ by floating-point error, so treat a relative range this small as constant.
_VARIANCE_TOLERANCE = 1e-12


def varies(value: ColumnOrName) -> Column:
    """Return whether a group's non-null values differ beyond the tolerance, or null if it has none."""
    min_value, max_value = F.min(value), F.max(value)
    return max_value - min_value > _VARIANCE_TOLERANCE * greatest(
        F.abs(min_value), F.abs(max_value)
    )


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over rows where both columns are non-null; null if either is constant there.

    The built-in `corr` raises an error on a constant column in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    both_vary = varies(when(y.isNotNull(), x)) & varies(when(x.isNotNull(), y))
    return when(
        both_vary, try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    )


def error_metrics(error: ColumnOrName) -> list[Column]:
    """Return forecast error aggregates: non-null count (`pairs`), mean error (`bias`), `mae` and `rmse`."""
    error = as_column(error)
    return [
        count(error).alias("pairs"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    ]
