from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hubspread.llm.batches import coalesce_batches


def make_sequential_batches(sizes: list[int]) -> list[pa.RecordBatch]:
    """Build batches of consecutive integers, at eight bytes per row."""
    return [
        pa.record_batch({"id": pa.array(range(*span), pa.int64())})
        for span in pairwise([0, *accumulate(sizes)])
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(0, 12)), st.integers(1, 100))
def test_coalesce_preserves_rows_in_order_and_respects_byte_limit(sizes, max_bytes):
    batches = make_sequential_batches(sizes)
    coalesced = list(coalesce_batches(batches, max_bytes))
    assert [
        row_id for batch in coalesced for row_id in batch["id"].to_pylist()
    ] == list(range(sum(sizes)))
    assert all(8 * len(batch) <= max_bytes or batch in batches for batch in coalesced)


def test_coalesces_small_batches():
    assert list(map(len, coalesce_batches(make_sequential_batches([2] * 12), 80))) == [
        10,
        10,
        4,
    ]
