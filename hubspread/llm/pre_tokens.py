"""Pre-tokenization that exactly matches tiktoken, the library that rank files are built for.

Which characters count as letters or numbers depends on the Unicode version, and `regex` often uses a newer one than
tiktoken. The members of a pattern's Unicode classes are therefore extracted from tiktoken once. The few texts that
contain a character the libraries classify differently use a slower fallback pattern with explicit code point ranges.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import regex
import tiktoken

_UNICODE_CLASS = re.compile(r"\\[pP]\{[^}]*\}")
_SURROGATES = range(0xD800, 0xE000)


class PreTokenizer:
    """A regex pre-tokenizer that can be pickled and sent to executors. Construction takes about a second."""

    def __init__(self, pattern: str) -> None:
        characters = "".join(
            chr(code) for code in range(sys.maxunicode + 1) if code not in _SURROGATES
        )
        classes, self._disputed = {}, set()
        for unicode_class in set(_UNICODE_CLASS.findall(pattern)):
            members = _get_tiktoken_class_members(unicode_class, characters)
            classes[unicode_class] = _build_character_class(map(ord, members))
            self._disputed |= set(members).symmetric_difference(
                regex.findall(unicode_class, characters)
            )
        self._usual = regex.compile(pattern)
        # VERSION1 enables nested character classes.
        self._spelled = regex.compile(
            _UNICODE_CLASS.sub(lambda match: classes[match[0]], pattern), regex.VERSION1
        )
        # Fast pre-check: most texts only contain code points below the first one that is classified differently.
        self._high = re.compile(
            f"[{re.escape(min(self._disputed, default=characters[-1]))}-{characters[-1]}]"
        )

    def split(self, text: str) -> list[str]:
        """Split `text` into pre-tokens."""
        return self._pattern_for(text).findall(text, concurrent=False)

    def split_in_steps(self, text: str, batch_size: int) -> Iterator[list[str]]:
        """Yield the same pre-tokens as `split`, in batches of at most `batch_size`."""
        matches = self._pattern_for(text).finditer(text, concurrent=False)
        while pre_tokens := [match[0] for match in islice(matches, batch_size)]:
            yield pre_tokens

    # The return type is quoted because it cannot be pickled with the class.
    def _pattern_for(self, text: str) -> "regex.Pattern":
        is_compatible = (
            text.isascii()
            or not self._high.search(text)
            or self._disputed.isdisjoint(text)
        )
        return self._usual if is_compatible else self._spelled


def _get_tiktoken_class_members(unicode_class: str, characters: str) -> str:
    """Return the characters tiktoken includes in `unicode_class`, relying on the encoder to drop unmatched input."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        unicode_class,
        pat_str=unicode_class,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return bytes(encoding.encode_ordinary(characters)).decode()


def _build_character_class(code_points: Iterable[int]) -> str:
    spans = (
        [code for _, code in run]
        for _, run in groupby(enumerate(code_points), lambda entry: entry[1] - entry[0])
    )
    return "[" + "".join(f"\\U{span[0]:08x}-\\U{span[-1]:08x}" for span in spans) + "]"
