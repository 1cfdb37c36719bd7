"""Top-k retrieval for one query, using term-at-a-time accumulation followed by document-at-a-time pruning.

Short posting lists are cheap to score exhaustively, and their rare terms dominate the ranking. Their accumulated
scores form one additional list, whose upper bound is the actual maximum rather than the sum of the per-term bounds.
That list and the long lists are then traversed with MaxScore; see Turtle and Flood, "Query Evaluation: Strategies and
Optimizations" (1995), and Fontoura et al., "Evaluation Strategies for Top-k Queries over Memory-Resident Inverted
Indexes" (2011).
"""

import heapq
import sys
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Maximum combined upper bound of the long lists left to MaxScore, as a fraction of the score threshold.
SKIPPED_SHARE = 0.25

_END_OF_POSTINGS = sys.maxsize


class Postings(NamedTuple):
    """A term's posting list: ascending document IDs, their score contributions, and an upper bound on those scores."""

    documents: np.ndarray
    scores: np.ndarray
    bound: int


class PostingCursor:
    """A forward-only cursor over a posting list."""

    __slots__ = ("_documents", "_scores", "_place", "document")

    def __init__(self, postings: Postings) -> None:
        # Memoryviews return Python ints on access, so skipped entries are never converted.
        self._documents = memoryview(postings.documents)
        self._scores = memoryview(postings.scores)
        self._move(0)

    def take(self, doc_id: int) -> int:
        """Advance past `doc_id` and return its score, or 0 if it is not in the list."""
        if self.document < doc_id:
            self._move(bisect_left(self._documents, doc_id, self._place))
        if self.document != doc_id:
            return 0
        self._move(self._place + 1)
        return self._scores[self._place - 1]

    def _move(self, position: int) -> None:
        self._place = position
        self.document = (
            self._documents[position]
            if position < len(self._documents)
            else _END_OF_POSTINGS
        )


def best_documents(
    short_doc_ids: np.ndarray,
    short_scores: np.ndarray,
    long_lists: Sequence[Postings],
    k: int,
    threshold: int = 1,
    skipped_share: float = SKIPPED_SHARE,
) -> list[tuple[int, int]]:
    """Return the top `k` `(score, doc_id)` pairs in arbitrary order, breaking ties by lowest document ID.

    The first two arguments are the concatenated postings of all short lists. Scores below `threshold`, which must
    be positive, are excluded.

    Pruning is ineffective if the long lists together could bring almost any document up to the threshold. The
    shortest of them are therefore also scored exhaustively, until the remaining upper bounds sum to at most
    `skipped_share` of the threshold.
    """
    long_lists = sorted(long_lists, key=lambda p: -len(p.documents))
    scores = np.zeros(
        max([short_doc_ids.max(initial=-1), *(p.documents[-1] for p in long_lists)])
        + 1,
        np.int64,
    )
    np.add.at(scores, short_doc_ids, short_scores)
    threshold = _update_threshold(threshold, scores, k)
    remaining_bound = sum(p.bound for p in long_lists)
    while remaining_bound > skipped_share * threshold:
        shortest = long_lists.pop()
        scores[shortest.documents] += shortest.scores
        threshold = _update_threshold(threshold, scores, k)
        remaining_bound = remaining_bound - shortest.bound
    candidates = np.flatnonzero(scores >= max(threshold - remaining_bound, 1))
    return _max_score_top_k(
        [
            Postings(candidates, scores[candidates], int(scores.max(initial=0))),
            *long_lists,
        ],
        k,
        threshold,
    )


def _update_threshold(threshold: int, partial_scores: np.ndarray, k: int) -> int:
    """Raise the threshold to the k-th highest partial score, a safe lower bound because scores only increase."""
    higher_scores = partial_scores[partial_scores > threshold]
    return (
        int(np.partition(higher_scores, -k)[-k])
        if len(higher_scores) >= k
        else threshold
    )


def _max_score_top_k(
    posting_lists: Sequence[Postings], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Return the top `k` `(score, doc_id)` pairs using MaxScore.

    Non-essential lists, whose upper bounds sum to less than `threshold`, generate no candidates. They are only
    probed for candidates from the essential lists.
    """
    posting_lists = sorted(posting_lists, key=lambda p: p.bound)
    cursors = list(map(PostingCursor, posting_lists))
    cum_bounds = list(accumulate(p.bound for p in posting_lists))
    heap: list[tuple[int, int]] = []
    while essential := cursors[
        (num_nonessential := bisect_left(cum_bounds, threshold)) :
    ]:
        if (doc_id := min(cursor.document for cursor in essential)) == _END_OF_POSTINGS:
            break
        score = sum(cursor.take(doc_id) for cursor in essential)
        while (
            num_nonessential and score + cum_bounds[num_nonessential - 1] >= threshold
        ):
            num_nonessential -= 1
            score += cursors[num_nonessential].take(doc_id)
        if score >= threshold:
            (heapq.heapreplace if len(heap) == k else heapq.heappush)(
                heap, (score, -doc_id)
            )
            if len(heap) == k:
                # IDs are visited in ascending order, so later documents lose ties and must exceed the heap minimum.
                threshold = heap[0][0] + 1
    return [(score, -negated_id) for score, negated_id in heap]
