"""Month-by-year pivot shared by the seasonal studies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hubspread.operators.reshape import pivot_month_by_year

# The last year of historical data is incomplete, so seasonal tables exclude it.
SEASONAL_CUTOFF_DATE = date(2023, 1, 1)


def seasonal_table(
    monthly: DataFrame, value_column: str, first_year: int, before: date
) -> DataFrame:
    """Pivot the months that end before `before` to one column per year, starting at `first_year`."""
    last_year = (before - timedelta(days=1)).year
    filtered = monthly.filter(col("month_end") < before)
    return pivot_month_by_year(
        filtered, "month_end", value_column, range(first_year, last_year + 1)
    )
