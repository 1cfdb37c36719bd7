"""Long-to-wide pivots and latest-record selection.

Every operator here is a single aggregation with explicit output columns: it needs one shuffle, combines
duplicates map-side, and has a schema that does not depend on the data.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    month,
    raise_error,
    struct,
    when,
)

from hubspread.functions.columns import all_of, any_of, keys_by_label


def pivot_mean(
    frame: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    value_col: str,
    labels: Mapping,
) -> DataFrame:
    """Pivot to one row per `index` and one column per label, containing the mean of `value_col`.

    `labels` maps values of `pivot_col` to column names; values that share a name are averaged together. Rows with
    an unmapped `pivot_col` or a null `value_col` are dropped.
    """
    filtered = frame.filter(
        col(pivot_col).isin(list(labels)) & col(value_col).isNotNull()
    )
    means = [
        avg(when(col(pivot_col).isin(keys), col(value_col))).alias(label)
        for label, keys in keys_by_label(labels).items()
    ]
    return filtered.groupBy(*index).agg(*means)


def pivot_by_conditions(
    frame: DataFrame,
    index: Sequence[str],
    value_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Pivot tenors or lead times into columns using conditional aggregation, avoiding a self-join.

    Each condition produces a column with the mean `value_col` of its matching rows. An `index` is kept
    only if every condition matches at least one row, even one with a null value.
    """
    means = [
        avg(when(condition, col(value_col))).alias(name)
        for name, condition in conditions.items()
    ]
    is_complete = all_of(bool_or(condition) for condition in conditions.values())
    return (
        frame.filter(any_of(conditions.values()))
        .groupBy(*index)
        .agg(*means, is_complete.alias("_complete"))
        .filter("_complete")
        .drop("_complete")
    )


def pivot_month_by_year(
    monthly: DataFrame,
    month_col: str,
    value_col: str,
    years: Iterable[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pivot monthly data to one row per month number and one column per year (`y2021`, ...).

    `month_col` may hold any date in the month. Multiple rows for one output cell raise an error.
    """

    def aggregate_year(year: int) -> Column:
        in_year = F.year(month_col) == year
        duplicate_error = raise_error(f"More than one row for a month of {year}")
        return when(count_if(in_year) > 1, duplicate_error).otherwise(
            F.max(when(in_year, col(value_col)))
        )

    year_cols = [aggregate_year(year).alias(f"y{year}") for year in years]
    index = [*keys, month(month_col).alias("month")]
    return (
        monthly.groupBy(*index).agg(*year_cols)
        if year_cols
        else monthly.select(*index).distinct()
    )


def latest(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the lexicographic maximum of the `order` columns for each key, with nulls ordered lowest.

    The operation is idempotent, and its result does not depend on row order or duplicates.
    """
    return (
        frame.groupBy(*keys)
        .agg(F.max(struct(*order)).alias("_latest"))
        .select(*keys, "_latest.*")
    )
