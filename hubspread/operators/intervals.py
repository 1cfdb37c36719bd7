"""Binned range join for overlapping time spans.

A join on two inequalities compares every pair of spans. Instead, each span is exploded into the time bins it
overlaps and matched with an equi-join on the bin, where adaptive query execution splits skewed bins. A pair that
shares several bins is kept only in the first, so no deduplication step is needed.

Spans of very different lengths can use several bin widths. Each pair is then matched at the width of its longer span,
so a span of centuries produces only a few rows and two short spans are never compared in a wide bin.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    when,
)

from hubspread.functions.market_time import MICROSECOND, epoch_micros, floor_to_multiple
from hubspread.operators.joins import require_distinct_names

# Column names for a span's start (inclusive) and end (exclusive).
Span = tuple[str, str]

# Inferred bin widths are powers of two, at least this many doublings apart, so a span overlaps at most 17 bins.
_DOUBLINGS_PER_WIDTH = 4


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_span: Span,
    right_span: Span,
    by: Sequence[str] = (),
    *,
    bin_width: timedelta | None = None,
    wider_bins: Sequence[timedelta] = (),
) -> DataFrame:
    """Return one row for each pair of left and right rows with equal `by` keys and overlapping spans.

    The overlap runs from `overlap_start` to `overlap_end`. Adjacent spans do not match, and neither do empty or
    reversed spans, or rows with a null key or bound. Bounds are wall-clock times or dates. Duplicate rows each produce
    their own matches.

    Bin widths do not affect the result. A span uses the largest width that fits in its length, with one row per bin it
    overlaps, plus one or two rows for each larger width. By default, widths are inferred in one eager pass over both
    sides. If the lengths are known, skip that pass by setting `bin_width` for the shorter spans and `wider_bins` for
    much longer ones, such as open-ended spans that run to the year 9999.
    """
    require_distinct_names(left, right, by)
    if bin_width is None and not wider_bins:
        widths = _choose_bin_widths(
            _log2_lengths(left, left_span, "left").union(
                _log2_lengths(right, right_span, "right")
            )
        )
    else:
        widths = [
            width // MICROSECOND for width in (bin_width or timedelta(0), *wider_bins)
        ]
    if any(narrow >= wide for narrow, wide in pairwise([0, *widths])):
        raise ValueError("bin_width must be positive, and wider_bins must rise from it")
    left_binned = _explode_to_bins(left, left_span, widths, "_left")
    right_binned = _explode_to_bins(right, right_span, widths, "_right")
    candidates = left_binned.join(right_binned, [*by, "_grid", "_bin"])
    start_cols, end_cols = zip(left_span, right_span)
    start = greatest(*start_cols)
    end = least(*end_cols)
    return candidates.filter((least("_left", "_right") == 0) & (start < end)).select(
        *left.columns,
        *[name for name in right.columns if name not in by],
        start.alias("overlap_start"),
        end.alias("overlap_end"),
    )


def _log2_lengths(spans: DataFrame, span: Span, side: str) -> DataFrame:
    """Return floor(log2(length in microseconds)) for each span of positive length."""
    start, end = map(epoch_micros, span)
    return spans.filter(start < end).select(
        lit(side).alias("side"), (length(F.bin(end - start)) - 1).alias("size")
    )


def _choose_bin_widths(lengths: DataFrame) -> list[int]:
    """Choose power-of-two bin widths from the log2 span lengths, adding a larger width only when a span needs it.

    Widths start at the larger of the two sides' minimum lengths, a lower bound on the longer span of any pair. Two
    spans are then compared only if their gap is less than the longer one's length. At most 63 exponents are collected
    per side.
    """
    exponents_by_side = [
        exponents
        for _, exponents in lengths.groupBy("side").agg(collect_set("size")).collect()
    ]
    width_exponents = [max(map(min, exponents_by_side), default=0)]
    for exponent in sorted(chain(*exponents_by_side)):
        if exponent >= width_exponents[-1] + _DOUBLINGS_PER_WIDTH:
            width_exponents.append(exponent)
    return [1 << exponent for exponent in width_exponents]


def _explode_to_bins(
    spans: DataFrame, span: Span, widths: Sequence[int], side: str
) -> DataFrame:
    """Explode each span into one row per `_bin` it overlaps in each of its grids, with the 0-based position in `side`."""
    start, end = map(epoch_micros, span)
    level = sum(((end - start >= width).cast("int") for width in widths[1:]), lit(0))
    spans_by_grid = spans.withColumn(
        "_grid", explode(when(start < end, _grid_ids(level, len(widths), side)))
    )
    width = array(*[lit(width).cast("long") for width in widths])[
        shiftright(col("_grid") + 1, 1)
    ]
    return spans_by_grid.select(
        "*",
        posexplode(sequence(floor_to_multiple(start, width), end - 1, width)).alias(
            side, "_bin"
        ),
    )


def _grid_ids(level: Column, num_levels: int, side: str) -> Column:
    """Return the IDs of the grids that a span at width index `level` is joined in.

    Grid `2n` matches pairs whose left span sets the `n`-th width, and `2n - 1` those whose right span does. Ties go
    to the left.
    """
    own_offset, other_offset = (0, 1) if side == "_left" else (1, 0)
    own_grid = when(level >= own_offset, 2 * level - own_offset)
    other_grids = [
        when(level + other_offset <= other_level, 2 * other_level - other_offset)
        for other_level in range(num_levels)
    ]
    return array_compact(array(own_grid, *other_grids))
