from pathlib import Path

import numpy as np
import pytest

from hubspread.llm.batches import stable_argsort
from hubspread.llm.block_sums import FAN_OUT, ShardedSum, sum_by_key
from hubspread.llm.hash_arrays import HashArrays
from hubspread.llm.language_model import fit_language_model
from hubspread.sources.files import resolve
from tests.llm.texts import documents, prose


def read_shard_bytes(model):
    folders = (Path(resolve(table.folder)[1]) for table in model.tables)
    return [
        [path.read_bytes() for path in sorted(folder.glob("*.arrow"))]
        for folder in folders
    ]


@pytest.mark.parametrize("size", [0, 1, 5_000])
@pytest.mark.parametrize(("least", "end"), [(0, 7), (0, 2**64), (2**64 - 100, 2**64)])
def test_stable_argsort_matches_numpy_for_any_key_width(size, least, end):
    keys = np.random.default_rng(size).integers(least, end, size, np.uint64)
    assert np.array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


@pytest.mark.parametrize("size", [0, 1, 300])
def test_sums_values_by_key(size):
    rows = np.random.default_rng(size).integers(-100, 100, (3, size))
    expected = [
        [key, *rows[1:, rows[0] == key].sum(axis=1)] for key in np.unique(rows[0])
    ]
    assert sorted(sum_by_key(rows, 1)[1].T.tolist()) == expected


@pytest.mark.parametrize("shards", [1, FAN_OUT, FAN_OUT + 1, FAN_OUT**2, 25_000_000])
def test_block_count_is_bounded_by_fan_out_for_any_shard_count(shards):
    rows = np.stack([np.arange(20_000), np.ones(20_000, np.int64)])
    blocks = ShardedSum(
        1, 2, shards, HashArrays("unused", shards, 1).shard_of
    ).to_blocks(rows)
    assert len(blocks) <= min(shards, FAN_OUT)
    assert sum(blocks["rows"].to_pylist()) == 20_000


def test_multi_stage_shuffle_produces_same_model(spark):
    docs = documents(spark, [None, "", "again " * 200, *map(prose, range(30))])
    direct, multi_stage = (
        fit_language_model(docs, text_bytes_per_shard=800, fan_out=n)
        for n in (FAN_OUT, 3)
    )
    assert multi_stage.shards > 3 * 3
    assert [len(table) for table in read_shard_bytes(multi_stage)] == [
        multi_stage.shards
    ] * len(multi_stage.tables)
    assert read_shard_bytes(multi_stage) == read_shard_bytes(direct)
    assert multi_stage.discounts == direct.discounts
