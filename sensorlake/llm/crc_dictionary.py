"""CRC-32 hashing of all word n-grams in a batch of texts, using a single Aho-Corasick scan.

The dictionary stores each distinct word between two delimiters, so it matches whole words only. A word's payload is
its CRC and its length in bytes. CRCs are linear, so an n-gram's CRC can be computed from adjacent payloads without
materializing the n-gram string.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np

from sensorlake.llm.arrays import offsets_to_segment_ids
from sensorlake.llm.text import Texts

_SPACE = b" "
# The automaton's recursion depth grows with key length, so longer words get a short alias that encodes their payload.
_MAX_KEY_BYTES = 256
_LONG_WORD = re.compile(rb"(?<= )[^ ]{%d,}" % (_MAX_KEY_BYTES + 1))


@dataclass(frozen=True)
class WordPayloads:
    """The CRC and byte length of each word. Entries at ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    crcs: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def scan(cls, texts: Texts) -> "WordPayloads":
        """Tokenize as `Texts.plain_words` does, matching against a dictionary of the distinct words."""
        lowercased = texts.lower()
        normalized = Texts(
            np.where(lowercased.is_delimiter(), np.uint8(ord(_SPACE)), lowercased.data),
            texts.offsets,
        )
        padded = [b" %b " % text for text in normalized.to_arrow().to_pylist()]
        payloads = {
            word: len(word) << 32 | zlib.crc32(word)
            for word in dict.fromkeys(b"".join(padded).split())
        }
        if aliases := {
            word: b"#%x" % payloads[word]
            for word in payloads
            if len(word) > _MAX_KEY_BYTES
        }:
            padded = [
                _LONG_WORD.sub(lambda match: aliases[match[0]], text) for text in padded
            ]
            payloads = {
                aliases.get(word, word): payload for word, payload in payloads.items()
            }

        matches = _matches(payloads, b"".join(padded))
        ends, matched_payloads = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        offsets = np.searchsorted(ends, np.cumsum([0, *map(len, padded)]))
        return cls(matched_payloads.astype(np.uint32), matched_payloads >> 32, offsets)

    def runs(self, min_n: int, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and CRCs of all space-joined n-grams, for each n from ``min_n`` to ``max_n``."""
        text_ids = offsets_to_segment_ids(self.offsets)
        crcs = self.crcs
        for n in range(1, max_n + 1):
            if n > 1:
                prefix_crcs = _shift_crcs(crcs[:-1], 0) ^ np.uint32(zlib.crc32(_SPACE))
                crcs = combine_crcs(
                    prefix_crcs, self.crcs[n - 1 :], self.lengths[n - 1 :]
                )
            if n >= min_n:
                in_same_text = text_ids[: len(crcs)] == text_ids[n - 1 :]
                yield text_ids[n - 1 :][in_same_text], crcs[in_same_text]


def combine_crcs(
    left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Compute the CRC of each concatenated pair of strings from their CRCs and the right string's byte length."""
    left = left.copy()
    for power in range(int(right_lengths.max(initial=0)).bit_length()):
        shift_idx = np.flatnonzero(right_lengths >> power & 1)
        left[shift_idx] = _shift_crcs(left[shift_idx], power)
    return left ^ right


def _matches(payloads: dict[bytes, int], text: bytes) -> Iterator[tuple[int, int]]:
    """Return the end position and payload of each word in the text. The automaton reads bytes as Latin-1 characters."""
    if not payloads:
        return iter(())
    automaton = ahocorasick.Automaton()
    for word, payload in payloads.items():
        automaton.add_word(f" {word.decode('latin-1')} ", payload)
    automaton.make_automaton()
    return automaton.iter(text.decode("latin-1"))


def _shift_crcs(crcs: np.ndarray, power: int) -> np.ndarray:
    """Return each CRC's contribution to the combined CRC after ``2 ** power`` bytes are appended."""
    table = _shift_table(power)
    return (
        table[0][crcs & 255]
        ^ table[1][crcs >> 8 & 255]
        ^ table[2][crcs >> 16 & 255]
        ^ table[3][crcs >> 24]
    )


@cache
def _shift_table(power: int) -> np.ndarray:
    """Build the `_shift_crcs` lookup table, covering every value of each of a CRC's four bytes."""
    if power:
        return _shift_crcs(_shift_table(power - 1), power - 1)
    extended_crcs = [
        [zlib.crc32(b"\0", value << 8 * byte_idx) for value in range(256)]
        for byte_idx in range(4)
    ]
    return np.array(extended_crcs, np.uint32) ^ np.uint32(zlib.crc32(b"\0"))
