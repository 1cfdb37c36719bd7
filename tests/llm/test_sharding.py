import itertools
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array

from hubspread.llm.queries import document_shards
from hubspread.llm.sharding import assign_shards, with_curve_index, write_shards
from tests.builders import NAN, make_df, parse_date, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, get_executed_plan, with_conflicting_columns


def assert_balanced_and_contiguous(result, n_shards):
    rows = collect_sorted_rows(result, "shard", "slot", "curve_index")
    shard_sizes = Counter(shard for shard, _, _ in rows)
    assert {shard_sizes[shard] for shard in range(n_shards)} <= {
        len(rows) // n_shards,
        len(rows) // n_shards + 1,
    }
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{i}" for i in range(dimensions)]
    cells = itertools.product(range(2**bits), repeat=dimensions)
    grid_df = make_df(
        spark, ", ".join(f"{axis} long" for axis in axes), cells
    ).withColumn("cell", array(*axes))
    ordered_cells = collect_sorted_rows(
        with_curve_index(grid_df, axes, bits), "curve_index", "cell"
    )
    assert [index for index, _ in ordered_cells] == list(
        range(2 ** (bits * dimensions))
    )
    for (_, cell), (_, next_cell) in itertools.pairwise(ordered_cells):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_curve_indices_shards_and_slots_match_reference(spark):
    def build_hilbert_curve(bits):
        """Return 2D grid cells in Hilbert order: four copies of the lower-order curve, the first and last reflected."""
        if bits == 0:
            return [(0, 0)]
        half = 2 ** (bits - 1)
        subcurve = build_hilbert_curve(bits - 1)
        return [
            *((y, x) for x, y in subcurve),
            *((x, y + half) for x, y in subcurve),
            *((x + half, y + half) for x, y in subcurve),
            *((2 * half - 1 - y, half - 1 - x) for x, y in subcurve),
        ]

    def get_rank_bucket(row, column):
        values = [other[column] for other in rows]
        if row[column] is None:
            return 0
        n_preceding = sum(value is None or value < row[column] for value in values)
        return int((n_preceding + values.count(row[column]) / 2) * 16 / len(rows))

    rng = random.Random(2)
    rows = [
        (doc_id, rng.choice([None, *"aaaabcdefgh"]), int(rng.expovariate(0.1)))
        for doc_id in rng.sample(range(999), 203)
    ]
    sort_keys = sorted(
        (
            build_hilbert_curve(4).index(
                (get_rank_bucket(row, 1), get_rank_bucket(row, 2))
            ),
            row[0],
        )
        for row in rows
    )
    shards = [position * 8 // len(rows) for position in range(len(rows))]
    expected = [
        (*sort_key, shard, i - shards.index(shard))
        for i, (sort_key, shard) in enumerate(zip(sort_keys, shards))
    ]
    sharded_df = assign_shards(
        make_df(spark, "doc_id long, site string, size int", rows),
        ["site", "size"],
        8,
        bits=4,
    )
    assert (
        collect_sorted_rows(sharded_df, "curve_index", "doc_id", "shard", "slot")
        == expected
    )


def test_files_are_clustered_on_every_dimension_despite_skew(spark, tmp_path):
    cells = list(itertools.product(range(32), repeat=2))
    random.Random(1).shuffle(cells)
    rows = [
        (doc_id, f"https://same.prefix/{x:02d}", 3.0**y)
        for doc_id, (x, y) in enumerate(cells)
    ]
    sharded_df = assign_shards(
        make_df(spark, "doc_id long, site string, size double", rows),
        ["site", "size"],
        16,
    )
    assert_balanced_and_contiguous(sharded_df, 16)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(16):
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert (
            len(shard_table),
            len(shard_table["site"].unique()),
            len(shard_table["size"].unique()),
        ) == (64, 8, 8)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [(7, "hot", 1.0, parse_date("2020-01-01"))] * 40 + [
        (None, None, None, None)
    ] * 3
    rows += [
        (doc_id, "tied", NAN, parse_date("2021-01-01")) for doc_id in range(100, 120)
    ]
    docs = make_df(spark, "doc_id long, site string, weight double, day date", rows)
    result = assign_shards(
        with_conflicting_columns(docs, ["Shard", "axis_0", "range"]),
        ["site", "weight", "day"],
        8,
    )
    assert_balanced_and_contiguous(result, 8)
    assert collect_sorted_rows(result, "doc_id", "site") == collect_sorted_rows(
        docs, "doc_id", "site"
    )
    assert set(collect_sorted_rows(result, "axis_0", "range", "row", "`a.b`")) == {
        ("mine",) * 4
    }
    tied_rows = collect_sorted_rows(
        result.filter("site = 'tied'"), "shard", "slot", "doc_id"
    )
    assert [row[2] for row in tied_rows] == list(range(100, 120))


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[:3], []],
    ids=["odd", "fewer than shards", "empty"],
)
def test_sharding_preserves_document_sizes_and_checksums(spark, texts):
    rows = [(doc_id, text, None, "one") for doc_id, text in enumerate(texts)]
    docs = make_df(spark, "doc_id long, text string, lang string, source string", rows)
    result = document_shards(spark, {"documents": docs})
    contents = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in enumerate(contents)
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "size", "text_crc32", "law") == expected
    )
    assert_balanced_and_contiguous(result, 8)
    assert "Exchange" not in get_executed_plan(result)


def test_rejects_curve_index_that_overflows_long(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), ["id"] * 8, 2, key="id")
