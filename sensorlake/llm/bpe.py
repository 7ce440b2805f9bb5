"""Byte-level BPE encoding from an existing rank table, using longest-prefix matching with backtracking.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its own
bytes. Instead of merging, the encoder therefore picks the longest token compatible with the previous
one and backtracks if there is none. Each position is reachable in only one way and is abandoned at
most once, so encoding takes linear time even for very long input without spaces.
"""

import base64
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.arrays import lengths_to_offsets
from sensorlake.llm.frames import add_computed_columns
from sensorlake.llm.parcels import to_list_array
from sensorlake.llm.text import Texts, factorize
from sensorlake.llm.workers import kept

# Pre-tokenisation pattern for the public 50k byte-level vocabularies. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK_FILE_BYTES = 64 << 20
_WORD_CACHE_SIZE = 300_000
_PAIR_CACHE_SIZE = 300_000
_NO_TOKEN = ""


class Tokenizer:
    """A BPE tokenizer built from a rank file. Each line holds a base64 token and its rank, which is also its id.

    Tokens are stored as Latin-1 strings, one character per byte, because the automaton matches strings.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._pattern = regex.compile(pattern)
        self._automaton = ahocorasick.Automaton()
        id_to_bytes = [None] * (max(self._ranks.values()) + 1)
        # Map each path through the automaton to the longest token that is a prefix of it.
        self._token_on = {"": _NO_TOKEN}
        for token in sorted(self._ranks, key=len):
            self._automaton.add_word(token, self._ranks[token])
            for end in range(1, len(token)):
                self._token_on.setdefault(token[:end], self._token_on[token[: end - 1]])
            self._token_on[token] = token
            id_to_bytes[self._ranks[token]] = token.encode("latin-1")
        self._automaton.make_automaton()
        self._reach = max(map(len, self._ranks))
        self._spellings = pa.array(id_to_bytes, pa.binary())
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._encode_word = lru_cache(_WORD_CACHE_SIZE)(self._encode_text)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct word is encoded only once."""
        texts = Texts.of(column)
        split_offsets = self._safe_cuts(texts)
        codes, words = factorize(Texts(texts.data, split_offsets).to_arrow())
        encoded = [
            (self._encode_word if len(word) < 64 else self._encode_text)(word)
            for word in words.to_pylist()
        ]
        ids = Texts.of(pa.array(encoded, pa.large_binary()).take(codes))
        return to_list_array(
            ids.offsets[np.searchsorted(split_offsets, texts.offsets)] // 4,
            ids.data.view(np.int32),
        )

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Return empty bytes for a null list, and null for a null or unknown id."""
        ids = pc.list_flatten(column)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        offsets = lengths_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
        return pc.binary_join(
            to_list_array(
                offsets, self._spellings.take(pc.if_else(in_range, ids, None))
            ),
            b"",
        )

    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        """Return split offsets that preserve all regex matches, including most word boundaries for `SPLIT_PATTERN`."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            is_letter = texts.lower().between("a", "z")
            is_boundary[1:-1] = (
                is_letter[:-1] & ~is_letter[1:] & (texts.data[1:] < 0x80)
            )
            is_boundary[:-2] |= (texts.data[:-1] == ord(" ")) & texts.between("!", "~")[
                1:
            ]
            is_boundary[1:-1] |= texts.between("!", "~")[:-1] & texts.is_space()[1:]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_text(self, text: bytes) -> bytes:
        """Encode text as packed 32-bit ids. By convention, a match that is in the vocabulary is never split."""
        ids = array("i")
        for match in self._pattern.findall(text.decode(errors="replace")):
            piece = match.encode().decode("latin-1")
            ids.extend(
                map(
                    self._ranks.get,
                    [piece] if piece in self._ranks else self._backtrack(piece),
                )
            )
        return ids.tobytes()

    def _backtrack(self, piece: str) -> list[str]:
        size = len(piece)
        max_token_len = self._reach
        prefix_to_token = self._token_on
        is_compatible = self._compatible
        longest_prefix = self._automaton.longest_prefix
        tokens, position, failed_positions = [], 0, set()
        candidate = prefix_to_token[piece[: longest_prefix(piece[:max_token_len])]]
        while True:
            end = position + len(candidate)
            if candidate == _NO_TOKEN:
                # The first token may be unreachable by BPE merges, so its failure does not rule out this position.
                if len(tokens) > 1:
                    failed_positions.add(position)
                position -= len(tokens[-1])
                candidate = prefix_to_token[tokens.pop()[:-1]]
            elif end in failed_positions or (
                tokens and not is_compatible(tokens[-1], candidate)
            ):
                candidate = prefix_to_token[candidate[:-1]]
            else:
                tokens.append(candidate)
                if end == size:
                    return tokens
                lookahead = piece[end : end + max_token_len]
                position = end
                candidate = prefix_to_token[lookahead[: longest_prefix(lookahead)]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` yields exactly these two tokens."""
        parts = list(left + right)
        get_rank = self._ranks.get
        sentinel_rank = len(self._spellings)
        ranks = [
            get_rank(first + second, sentinel_rank)
            for first, second in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) != sentinel_rank:
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], sentinel_rank)
        return parts == [left, right]


def _get_worker_tokenizer(rank_file: bytes, pattern: str) -> Tokenizer:
    """Return the worker's cached tokenizer, which is retained with its memoised results while tasks use it."""
    return kept(Tokenizer, rank_file, pattern)


def _broadcast_ranks(spark: SparkSession, path: str) -> Broadcast:
    with open(path, "rb") as file:
        content = file.read(MAX_RANK_FILE_BYTES + 1)
    if len(content) > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a rank file.")
    return spark.sparkContext.broadcast(content)


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full ``text`` without special tokens. Requires no shuffle.

    ``ranks_path`` is a local file on the driver. With ``round_trip``, the same pass also adds ``decoded``
    (see `decode_ids`). Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, without deduplication or truncation. Empty input produces empty output.
    """
    ranks = _broadcast_ranks(docs.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        tokenizer = _get_worker_tokenizer(ranks.value, pattern)
        ids = tokenizer.encode(texts)
        return (
            {"token_ids": ids, "decoded": tokenizer.decode(ids)}
            if round_trip
            else {"token_ids": ids}
        )

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return add_computed_columns(docs, "text", encode_batch, schema, portion=2 << 20)


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for a null list, null for a null or unknown id."""
    ranks = _broadcast_ranks(encoded_df.sparkSession, ranks_path)

    def decode_batch(ids: pa.Array) -> dict[str, pa.Array]:
        return {
            "decoded": _get_worker_tokenizer(ranks.value, SPLIT_PATTERN).decode(ids)
        }

    return add_computed_columns(encoded_df, "token_ids", decode_batch, "decoded binary")
