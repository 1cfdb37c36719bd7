from types import SimpleNamespace

import pyarrow as pa

from hubspread.llm.word_ranks import _lookup_ranks


def test_looks_up_word_ranks_by_language_across_blocks():
    blocks = [
        pa.record_batch(
            {
                "lang": ["en", "de", "en"],
                "word": [b"die", b"die", b"absent"],
                "rank": [1, 2, 3],
            }
        ),
        pa.record_batch({"lang": ["en"], "word": [b"cast"], "rank": [4]}),
    ]
    texts = [
        pa.record_batch({"lang": [lang], "text": [b"Die cast, rare"]})
        for lang in ("en", "de", "fr", "en")
    ]
    ranks = _lookup_ranks(SimpleNamespace(blocks=lambda rows: blocks), iter(texts))
    assert [lang_ranks.tolist() for lang_ranks in ranks] == [
        [1, 4, 0, 0, 0, 1, 4, 0, 0],
        [2, 0, 0, 0],
        [0, 0, 0, 0],
    ]
