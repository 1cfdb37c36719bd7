"""License detection using an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. Templates are bucketed by length, and for each bucket texts are split into blocks twice as
long as its longest template. Blocks overlap by 50%, so every notice fits entirely in some block regardless of line
breaks, and a full-length license template does not increase the block size for short notices. The first pass counts
template tokens across the corpus to rank them by frequency. The second joins each task's blocks to the templates
using `PrefixIndex`. Documents are never shuffled, so duplicates and common notices do not create hot keys.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array

from hubspread.llm.batches import (
    lengths_to_offsets,
    groups,
    offsets_to_segment_ids,
    concat_ranges,
    split_by_size,
    iter_text_chunks,
    to_utf8_bytes,
)
from hubspread.llm.columns import with_struct_fields
from hubspread.llm.license_texts import TEMPLATES, LicenseTemplate
from hubspread.llm.set_join import PrefixIndex, TokenSets
from hubspread.llm.words import EncodedWords, coded_words

# Templates are serialized with every task. This limit is several times the combined length of all common licenses.
MAX_TEMPLATE_WORDS = 1_000_000
# Maximum template length in the first bucket. The limit doubles with each subsequent bucket.
FIRST_LENGTH_BUCKET_WORDS = 64

# Batch size, in words, for verbatim template comparison.
_STEP = 1 << 19
_NOTICE_FIELDS = {
    "template": "int",
    "label": "string",
    "start": "bigint",
    "end": "bigint",
    "containment": "double",
}


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text: str = "text",
) -> DataFrame:
    """Add `n_words` and a `notices` array of all template matches, sorted by text position and then template index.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each notice has the
    `template` index, its `label`, the `containment` score and a zero-based word range [`start`, `end`). Verbatim
    templates yield one notice per occurrence, and others one per matching block. Overlapping matches are all reported.

    Null and empty texts have no words or notices. All rows are preserved, including duplicates, empty input gives empty
    output, and same-named columns are overwritten. Very long texts are loaded whole, using about 5x their size.
    """
    lexicon = _Lexicon(templates)
    matcher = _TemplateMatcher(
        templates,
        lexicon,
        _count_template_tokens(docs.select(to_utf8_bytes(text).alias("text")), lexicon),
    )
    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in _NOTICE_FIELDS.items()
    )

    @arrow_udf(f"n_words bigint, notices array<struct<{fields}>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield matcher.scan(coded_words(texts))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression that uses the notices.
    return with_struct_fields(
        docs, scan.asNondeterministic()(to_utf8_bytes(text)), ["n_words", "notices"]
    )


def distinct_labels(notices: Column) -> Column:
    """Return the sorted, distinct labels of a notices array."""
    return sort_array(array_distinct(notices["label"]))


class _Lexicon:
    """The vocabulary of template tokens. No other token can contribute to a block's overlap with a template.

    A token key packs the 1-based IDs of its two words. A single-word template uses that word as its token, with 0 as
    the second ID.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        self.words = coded_words([template.text.encode() for template in templates])
        self.lengths = np.diff(self.words.bounds)
        if (
            not 0 < len(self.words.codes) <= MAX_TEMPLATE_WORDS
            or not self.lengths.all()
        ):
            raise ValueError(
                f"Every template needs a word, and all together from 1 to {MAX_TEMPLATE_WORDS} of them"
            )
        self._base = len(self.words.vocabulary) + 1
        word_ids = self.words.codes.astype(np.int64) + 1
        next_word_ids = np.append(word_ids[1:], 0)
        next_word_ids[self.words.bounds[1:] - 1] = 0
        template_ids = offsets_to_segment_ids(self.words.bounds)
        is_token = (next_word_ids > 0) | (self.lengths[template_ids] == 1)
        self.keys, self.tokens = np.unique(
            (word_ids * self._base + next_word_ids)[is_token], return_inverse=True
        )
        self.template_of_token = template_ids[is_token]

    def occurrences(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each occurrence's token and first and last word positions, given vocabulary codes from `places_in`."""
        known_pos = np.flatnonzero(codes >= 0)
        bigram_pos = known_pos[:-1][
            (np.diff(known_pos) == 1) & ~np.isin(known_pos[1:], offsets)
        ]
        unigram_pos = known_pos if (self.lengths == 1).any() else known_pos[:0]
        first_pos = np.concatenate([bigram_pos, unigram_pos])
        last_pos = np.concatenate([bigram_pos + 1, unigram_pos])
        keys = (codes[first_pos].astype(np.int64) + 1) * self._base + (
            codes[last_pos] + 1
        ) * (last_pos > first_pos)
        tokens = np.searchsorted(self.keys, keys)
        is_match = self.keys.take(tokens, mode="clip") == keys
        return tokens[is_match], first_pos[is_match], last_pos[is_match]

    def spelled_at(
        self, codes: np.ndarray, positions: np.ndarray, template_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each template matches verbatim at its position, dropping candidates at the first mismatch."""
        is_match = np.zeros(len(positions), bool)
        pending = np.arange(len(positions))
        word_index = 0
        while len(pending):
            expected = self.words.codes[
                self.words.bounds[template_ids[pending]] + word_index
            ]
            pending = pending[codes[positions[pending] + word_index] == expected]
            word_index += 1
            is_match[pending] = self.lengths[template_ids[pending]] == word_index
            pending = pending[~is_match[pending]]
        return is_match


def _count_template_tokens(texts: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Return the corpus frequency of each template token. `MAX_TEMPLATE_WORDS` bounds the size of the result."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(lexicon.keys), np.int64)
        for words in map(
            coded_words, iter_text_chunks(batch["text"] for batch in batches)
        ):
            tokens, _, _ = lexicon.occurrences(
                words.places_in(lexicon.words.vocabulary), words.bounds
            )
            np.add.at(counts, tokens, 1)
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    tokens, freqs = (
        texts.mapInArrow(count_tokens, "token long, uses long")
        .groupBy("token")
        .sum("uses")
        .toArrow()
        .columns
    )
    totals = np.zeros(len(lexicon.keys), np.int64)
    totals[tokens.to_numpy()] = freqs.to_numpy()
    return totals


class _TemplateMatcher:
    """Matches texts against the license templates within a task."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        lexicon: _Lexicon,
        token_counts: np.ndarray,
    ) -> None:
        thresholds = np.array([template.containment for template in templates])
        if not ((0 < thresholds) & (thresholds <= 1)).all():
            raise ValueError("A template's containment must be above 0 and at most 1")
        self._lexicon = lexicon
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._ranks = np.argsort(np.argsort(token_counts, kind="stable"))
        token_sets = TokenSets.of(
            lexicon.template_of_token,
            self._ranks[lexicon.tokens],
            len(templates),
            len(self._ranks),
        )
        self._sizes = token_sets.sizes
        # Round first so floating-point error in a product like 0.7 * 10 cannot require an extra token.
        min_overlaps = (
            np.ceil(np.round(thresholds * token_sets.sizes, 9)).clip(1).astype(np.int64)
        )
        verbatim = np.array([template.verbatim for template in templates])
        bucket_ids = (
            np.ceil(np.log2(lexicon.lengths / FIRST_LENGTH_BUCKET_WORDS))
            .clip(0)
            .astype(np.int64)
        )
        self._classes = [
            _LengthBucket(
                lexicon,
                template_ids,
                PrefixIndex(token_sets.take(template_ids), min_overlaps[template_ids]),
                verbatim,
            )
            for _, template_ids in groups(bucket_ids)
        ]

    def scan(self, words: EncodedWords) -> pa.StructArray:
        codes = words.places_in(self._lexicon.words.vocabulary)
        tokens, first_pos, last_pos = self._lexicon.occurrences(codes, words.bounds)
        occurrences = np.stack([self._ranks[tokens], first_pos, last_pos])
        matches = np.hstack(
            [
                bucket.matches(occurrences, codes, words.bounds)
                for bucket in self._classes
            ]
        )

        text_ids, starts, template_ids, ends, overlaps = matches[
            :, np.lexsort(matches[2::-1])
        ]
        containment = overlaps / self._sizes[template_ids]
        fields = [
            template_ids.astype(np.int32),
            self._labels.take(template_ids),
            starts,
            ends,
            containment,
        ]
        offsets = np.searchsorted(text_ids, np.arange(len(words.bounds)))
        notices = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, list(_NOTICE_FIELDS))
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), notices], ["n_words", "notices"]
        )


class _LengthBucket:
    """Templates of similar length that share the same text blocks and prefix index."""

    def __init__(
        self,
        lexicon: _Lexicon,
        template_ids: np.ndarray,
        index: PrefixIndex,
        verbatim: np.ndarray,
    ) -> None:
        self._lexicon = lexicon
        self._members = template_ids
        self._index = index
        self._verbatim = verbatim
        self._stride = int(lexicon.lengths[template_ids].max())

    def matches(
        self, occurrences: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return all matches as five rows: text index, start, template index, end and token overlap."""
        n_words = np.diff(offsets)
        block_offsets = lengths_to_offsets(-(-n_words // self._stride))
        block_ids, pattern_ids, overlaps = self._index.join(
            self._blocks(occurrences, offsets, block_offsets)
        )
        text_ids = np.searchsorted(block_offsets, block_ids, "right") - 1
        template_ids = self._members[pattern_ids]
        starts = (block_ids - block_offsets[text_ids]) * self._stride
        matches = np.stack(
            [
                text_ids,
                starts,
                template_ids,
                np.minimum(starts + 2 * self._stride, n_words[text_ids]),
                overlaps,
            ]
        )
        verbatim = self._verbatim[template_ids]
        return np.hstack(
            [matches[:, ~verbatim], *self._places(matches[:, verbatim], codes, offsets)]
        )

    def _blocks(
        self, occurrences: np.ndarray, offsets: np.ndarray, block_offsets: np.ndarray
    ) -> TokenSets:
        """Assign each token to the block whose first half it starts in, and to the previous block if it fits there."""
        tokens, first_pos, last_pos = occurrences
        text_ids = np.searchsorted(offsets, first_pos, "right") - 1
        local_block_ids = (first_pos - offsets[text_ids]) // self._stride
        block_ids = block_offsets[text_ids] + local_block_ids
        in_prev_block = (local_block_ids > 0) & (
            (last_pos - offsets[text_ids]) // self._stride == local_block_ids
        )
        set_ids = np.append(block_ids, block_ids[in_prev_block] - 1)
        tokens = np.append(tokens, tokens[in_prev_block])
        return TokenSets.of(
            set_ids, tokens, block_offsets[-1], self._index.patterns.universe
        )

    def _places(
        self, matches: np.ndarray, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Refine block matches to the verbatim template occurrences that start in the first half of each block."""
        text_ids, starts, template_ids, ends, _ = matches
        lengths = self._lexicon.lengths[template_ids]
        n_candidates = np.clip(ends - starts - lengths + 1, 0, self._stride)
        for chunk in split_by_size(n_candidates, _STEP):
            match_ids = chunk.start + offsets_to_segment_ids(
                lengths_to_offsets(n_candidates[chunk])
            )
            positions = concat_ranges(starts[chunk], n_candidates[chunk])
            is_exact = self._lexicon.spelled_at(
                codes, offsets[text_ids[match_ids]] + positions, template_ids[match_ids]
            )
            exact_matches = matches[:, match_ids[is_exact]]
            exact_matches[1], exact_matches[3] = (
                positions[is_exact],
                positions[is_exact] + lengths[match_ids[is_exact]],
            )
            yield exact_matches
