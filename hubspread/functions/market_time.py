"""Date and time expressions for the market calendar.

Timestamps are `timestamp_ntz` in the market's wall-clock time. Unlike `date_trunc`, these helpers never convert
through the session time zone, so source timestamps around daylight saving time (DST) transitions are not shifted.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_format,
    date_sub,
    explode,
    hour,
    last_day,
    lit,
    next_day,
    pmod,
    sequence,
    timestamp_add,
    trunc,
    weekday,
    when,
    window,
)

from hubspread.functions.columns import ColumnOrName, as_column

# Hours ending 7 to 22 are on-peak, on every day of the week.
ON_PEAK_HOURS = range(7, 23)

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_lit(value: date | str) -> Column:
    """Return a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def interval_start(time: ColumnOrName, minutes: int) -> Column:
    """Return the start of the `minutes`-long interval containing `time`.

    This uses a tumbling window, so each `select` supports only one duration and drops rows with a null timestamp.
    """
    return window(time, f"{minutes} minutes")["start"]


def hour_start(time: ColumnOrName) -> Column:
    """Truncate `time` to the hour; see `interval_start` for caveats."""
    return interval_start(time, 60)


def hour_ending(time: ColumnOrName) -> Column:
    """Return the hour-ending number, from 1 (the hour starting at midnight) to 24."""
    return hour(time) + 1


def start_of_hour_ending(day: ColumnOrName, hour_number: ColumnOrName) -> Column:
    """Return the start timestamp of an hour ending on `day`; hour ending 25 maps to the next midnight."""
    return timestamp_add(
        "HOUR",
        as_column(hour_number).cast("long") - 1,
        as_column(day).cast("timestamp_ntz"),
    )


def is_on_peak(time: ColumnOrName) -> Column:
    """Return whether `time` falls in an on-peak hour."""
    return hour_ending(time).between(ON_PEAK_HOURS[0], ON_PEAK_HOURS[-1])


def day_of(time: ColumnOrName) -> Column:
    """Return the calendar date of `time`."""
    return as_column(time).cast("date")


def week_end(time: ColumnOrName) -> Column:
    """Return the Sunday that ends the Monday-to-Sunday week containing `time`."""
    return next_day(date_sub(day_of(time), 1), "Sun")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month containing `time`."""
    return trunc(day_of(time), "month")


def month_end(time: ColumnOrName) -> Column:
    """Return the last day of the month containing `time`."""
    return last_day(day_of(time))


def delivery_month(trade_date: ColumnOrName, months_ahead: int) -> Column:
    """Return the first day of the month `months_ahead` months after the trade date; 1 is the prompt month."""
    return add_months(month_start(trade_date), months_ahead)


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English weekday name, such as 'Monday'."""
    return date_format(day, "EEEE")


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether `day` is a Saturday or a Sunday."""
    return weekday(day) >= 5


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per date from `start` to `end` inclusive, or no rows if `end` is before `start`."""
    return explode(when(as_column(start) <= as_column(end), sequence(start, end)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference `end - start` in whole seconds."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert `time` to wall-clock microseconds since 1970-01-01; a date is interpreted as midnight."""
    return call_function(
        "div",
        as_column(time).cast("timestamp_ntz") - timestamp_ntz_lit(EPOCH),
        lit(MICROSECOND),
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a `timestamp_ntz`; the inverse of `epoch_micros`."""
    return timestamp_ntz_lit(EPOCH) + lit(MICROSECOND) * as_column(micros)


def floor_to_multiple(value: ColumnOrName, step: Column | int) -> Column:
    """Round an integer down to a multiple of `step`; negative values round toward negative infinity."""
    return as_column(value) - pmod(value, lit(step))
