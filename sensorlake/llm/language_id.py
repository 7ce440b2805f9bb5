"""Word-level language identification for texts that may contain code-switching.

A linear-chain CRF labels every word from its affixes, its byte n-grams, its entry in a learned
lexicon and the labels of its neighbours. Only document-level labels are available, so training sequences
are built by splicing passages from different documents, which also lets the model learn language transitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sensorlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    run_offsets,
    weighted_slices,
)
from sensorlake.llm.crf import Crf, WordFeatures, fit_crf
from sensorlake.llm.frames import add_computed_columns, seeded_fraction, work_tables
from sensorlake.llm.parcels import to_list_array, to_struct_array
from sensorlake.llm.text import Texts, factorize, iter_batches
from sensorlake.operators.skew import lookup_join

UNDETERMINED = "und"

# Feature hash width in bits per label, reduced if necessary to keep the weight table within 32 MB.
_FEATURE_BITS = 18
_TABLE_BITS = 23
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (3, 4, 5)
# Inference splits each text into chunks of this many words, linked by message passing.
_CHUNK_WORDS = 512
_TRAINING_CHAIN_WORDS = 64
# Chunks are batched until the lattice size (words times languages) reaches this limit.
_LATTICE_CELLS = 1 << 21
# Mean number of words between splice points in the training text.
_SPLICE_WORDS = 32
# Training passages are also capped in bytes, since some scripts have no spaces between words.
_PASSAGE_BYTES_PER_WORD = 32


@dataclass(frozen=True)
class LanguageModel:
    """A CRF whose labels are indices into ``languages``."""

    languages: tuple[str, ...]
    crf: Crf


@dataclass(frozen=True)
class _LetterWords:
    """Words containing at least one letter, with their byte spans and indices into the ``spellings`` vocabulary."""

    spellings: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_LetterWords":
        words = texts.words()
        token_ids, unique_tokens = factorize(words.as_texts().to_arrow())
        letters = pc.replace_substring_regex(_as_strings(unique_tokens), r"[^\pL]+", "")
        vocab_ids, vocab = factorize(pc.utf8_lower(letters))
        valid_indices = np.flatnonzero(
            (pc.binary_length(letters).to_numpy() > 0)[token_ids]
        )
        offsets = np.searchsorted(valid_indices, words.offsets)
        return cls(
            vocab,
            vocab_ids[token_ids[valid_indices]],
            words.starts[valid_indices],
            words.ends[valid_indices],
            offsets,
        )


def fit_language_model(
    docs: DataFrame, max_documents: int = 4_000, passage_words: int = 48, seed: int = 0
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``.

    Samples at most ``max_documents`` distinct texts: one per language first, then roughly balanced across languages.
    Each contributes one passage of up to ``passage_words`` words from any position, regardless of its length. Rows
    with a null ``lang`` or no letters are ignored, and duplicates count once. Empty input gives a model with no
    languages that labels every text undetermined. The weights use at most 32 MB for any number of languages.
    """
    rows = _sample_passages(docs, max_documents, passage_words, seed)
    languages, row_labels = np.unique([row.lang for row in rows], return_inverse=True)
    words = _LetterWords.of(
        Texts.of(pa.array([bytes(row.text) for row in rows], pa.binary()))
    )
    rng = np.random.default_rng(seed)
    word_order = _splice_passages(words.offsets, rng)
    sequence_offsets = np.append(
        np.arange(0, len(word_order), _TRAINING_CHAIN_WORDS), len(word_order)
    )
    labels = row_labels[offsets_to_segment_ids(words.offsets)][word_order]
    num_labels = max(len(languages), 1)
    num_slots = 1 << min(_FEATURE_BITS, _TABLE_BITS - (num_labels - 1).bit_length())
    features = _extract_word_features(words.spellings, num_slots)
    crf = fit_crf(
        features,
        words.numbers[word_order],
        labels,
        sequence_offsets,
        (num_slots, num_labels),
        rng,
    )
    return LanguageModel(tuple(languages.tolist()), crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in ``text``, without a shuffle. Adds these columns:

    - ``lang_pred``: the language with the highest expected word count, with ties broken by name.
    - ``score``: the expected fraction of words in that language, from 0 to 1.
    - ``lang_spans``: runs of words with the same label, as ``lang`` and the byte offsets ``start`` and ``end``.

    Each text is one sequence, regardless of length. A text that is null or has no letters is `UNDETERMINED`, with
    score 0 and no spans. Rows are scored independently, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, lang_spans array<struct<lang: string, start: long, end: long>>"
    batch_bytes = 4 * _LATTICE_CELLS // max(len(model.languages), 4)
    return add_computed_columns(
        docs,
        "text",
        lambda texts: _predict_languages(Texts.of(texts), broadcast_model.value),
        schema,
        batch_bytes,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, where one known language makes up at least ``min_score`` of the words.

    A model with no languages cannot score texts, so in that case only rows without any letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _sample_passages(
    docs: DataFrame, max_documents: int, passage_words: int, seed: int
) -> list[Row]:
    """Sample passages by text hash, at a rate inversely proportional to each language's distinct text count."""
    valid_df = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    valid_df = valid_df.select(
        "lang", "text", seeded_fraction(seed, "text").alias("draw")
    )
    with work_tables(docs.sparkSession) as materialize:
        lang_stats_df = valid_df.groupBy("lang").agg(
            F.approx_count_distinct("draw").alias("size"), F.min("draw").alias("first")
        )
        lang_stats_df = materialize(lang_stats_df)
        approx_rank = F.when(F.col("draw") == F.col("first"), -1.0).otherwise(
            F.col("draw")
        ) * F.col("size")
        ranked_df = lookup_join(valid_df, lang_stats_df, ["lang"]).select(
            "lang", "text", approx_rank.alias("place")
        )
        sampled_df = ranked_df.filter(
            F.col("place") < max_documents / max(lang_stats_df.count(), 1)
        )
        passages_df = add_computed_columns(
            sampled_df,
            "text",
            lambda texts: _passages(texts, passage_words),
            "text binary",
        )
        return (
            passages_df.filter(F.length("text") > 0)
            .distinct()
            .orderBy("place", "lang")
            .take(max_documents)
        )


def _as_strings(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [word.decode(errors="replace") for word in words.to_pylist()], pa.string()
        )


def _extract_word_features(vocab: pa.Array, num_slots: int) -> WordFeatures:
    """Hash each word's lexicon entry, prefixes, suffixes and n-grams. N-grams include a space on either side of the word."""
    padded = Texts.of(pc.binary_join_element_wise(" ", vocab, " ", ""))
    lengths = np.diff(padded.offsets)
    size = len(padded.data)
    byte_windows = np.ndarray(
        size, "<u8", np.append(padded.data, np.zeros(8, np.uint8)), strides=(1,)
    ).copy()

    def hash_features(feature_type: int, values: np.ndarray) -> np.ndarray:
        return (
            (values << 8 | np.uint64(feature_type)) * GOLDEN_GAMMA
            >> (65 - num_slots.bit_length())
        ).astype(np.int32)

    def take_first_bytes(values: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        return values & ((1 << 8 * num_bytes) - 1).view(np.uint64)

    word_features = [hash_features(0, padded.hashes())]
    for length in _AFFIX_LENGTHS:
        num_bytes = np.minimum(length, lengths - 2)
        word_features.append(
            hash_features(
                0x10 + length,
                take_first_bytes(byte_windows[padded.offsets[:-1] + 1], num_bytes),
            )
        )
        word_features.append(
            hash_features(
                0x20 + length,
                take_first_bytes(
                    byte_windows[padded.offsets[1:] - 1 - num_bytes], num_bytes
                ),
            )
        )
    remaining_bytes = np.repeat(padded.offsets[1:], lengths) - np.arange(size)
    ngrams = [
        hash_features(
            length, take_first_bytes(byte_windows, np.minimum(length, remaining_bytes))
        )
        for length in _NGRAM_LENGTHS
    ]

    offsets = lengths_to_offsets(len(word_features) + len(ngrams) * lengths)
    is_ngram = np.ones(offsets[-1], bool)
    is_ngram[offsets[:-1, None] + np.arange(len(word_features))] = False
    ids = np.empty(offsets[-1], np.int32)
    ids[~is_ngram], ids[is_ngram] = (
        np.column_stack(word_features).ravel(),
        np.column_stack(ngrams).ravel(),
    )
    return WordFeatures(ids, offsets)


def _passages(column: pa.Array, max_words: int) -> dict[str, list[bytes]]:
    """Extract up to ``max_words`` consecutive words from each text, starting at a position derived from its hash."""
    texts = Texts.of(column)
    words = _LetterWords.of(texts)
    passages = [b""] * len(texts)
    word_counts = np.diff(words.offsets)
    first_words = words.offsets[:-1] + texts.hashes().view(np.int64) % np.maximum(
        word_counts - max_words + 1, 1
    )
    for row in np.flatnonzero(word_counts):
        start = words.starts[first_words[row]]
        end = words.ends[first_words[row] + min(word_counts[row], max_words) - 1]
        passages[row] = texts.data[
            start : min(end, start + max_words * _PASSAGE_BYTES_PER_WORD)
        ].tobytes()
    return {"text": passages}


def _splice_passages(offsets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Split the passages at random points, shuffle the segments and return the resulting word order."""
    split_points = np.union1d(
        offsets, np.flatnonzero(rng.random(offsets[-1]) < 1 / _SPLICE_WORDS)
    )
    order = rng.permutation(len(split_points) - 1)
    return concat_ranges(split_points[order], np.diff(split_points)[order])


def _label_words(words: _LetterWords, crf: Crf) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's most likely label and each text's expected word count per label.

    The lattice held in memory is bounded regardless of text length and label count. A chunk is recomputed
    whenever an incoming message changes, so the result matches inference over the full sequence.
    """
    num_labels = len(crf.transitions)
    chunk_counts = -(-np.diff(words.offsets) // _CHUNK_WORDS)
    index_in_text = concat_ranges(0, chunk_counts)
    starts = np.repeat(words.offsets[:-1], chunk_counts) + _CHUNK_WORDS * index_in_text
    successors = np.flatnonzero(index_in_text)
    lengths, stale = np.diff(starts, append=len(words.numbers)), np.arange(len(starts))
    predictions = np.zeros(len(words.numbers), int)
    expected_counts = np.zeros((len(starts), num_labels))
    forward_in, backward_in, forward_out, backward_out = np.ones(
        (4, len(starts), num_labels)
    )
    while len(stale):
        for chunk_ids in (
            stale[batch]
            for batch in weighted_slices(lengths[stale], _LATTICE_CELLS // num_labels)
        ):
            word_indices = concat_ranges(starts[chunk_ids], lengths[chunk_ids])
            offsets = lengths_to_offsets(lengths[chunk_ids])
            marginals, forward_out[chunk_ids], backward_out[chunk_ids] = (
                crf.between_messages(
                    _compute_potentials(words, word_indices, crf),
                    offsets,
                    forward_in[chunk_ids],
                    backward_in[chunk_ids],
                )
            )
            predictions[word_indices], expected_counts[chunk_ids] = marginals.argmax(
                axis=1
            ), segment_sums(marginals, offsets, np.float64)
        changed = _update_messages(
            forward_out[successors - 1], forward_in, successors
        ), _update_messages(backward_out[successors], backward_in, successors - 1)
        stale = np.union1d(*changed)
    return predictions, segment_sums(
        expected_counts, lengths_to_offsets(chunk_counts), np.float64
    )


def _compute_potentials(
    words: _LetterWords, word_indices: np.ndarray, crf: Crf
) -> np.ndarray:
    (num_slots, num_labels), (inverse, unique_ids) = crf.weights.shape, factorize(
        words.numbers[word_indices]
    )
    batches = iter_batches(
        words.spellings.take(unique_ids), 2 * _LATTICE_CELLS // num_labels
    )
    return np.vstack(
        [crf.potentials(_extract_word_features(batch, num_slots)) for batch in batches]
    ).take(inverse, axis=0)


def _update_messages(
    messages: np.ndarray, incoming: np.ndarray, chunk_ids: np.ndarray
) -> np.ndarray:
    """Update ``incoming`` in place and return the chunks whose message changed by more than rounding error."""
    unchanged = np.isclose(incoming[chunk_ids], messages, rtol=1e-10, atol=0).all(
        axis=1
    )
    incoming[chunk_ids] = messages
    return chunk_ids[~unchanged]


def _predict_languages(
    texts: Texts, model: LanguageModel
) -> dict[str, np.ndarray | pa.Array]:
    words = _LetterWords.of(
        texts if model.languages else Texts(texts.data[:0], texts.offsets * 0)
    )
    word_counts = np.diff(words.offsets)
    text_ids = offsets_to_segment_ids(words.offsets)
    predictions, expected_counts = _label_words(words, model.crf)

    label_names = pa.array([*model.languages, UNDETERMINED])
    scores = (expected_counts / np.maximum(word_counts, 1)[:, None]).round(9)
    span_offsets = run_offsets(predictions, text_ids)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    text_starts = texts.offsets[text_ids[first]]
    spans = to_struct_array(
        lang=label_names.take(predictions[first]),
        start=words.starts[first] - text_starts,
        end=words.ends[last] - text_starts,
    )
    return {
        "lang_pred": label_names.take(
            np.where(word_counts > 0, scores.argmax(axis=1), len(label_names) - 1)
        ),
        "score": scores.max(axis=1),
        "lang_spans": to_list_array(np.searchsorted(first, words.offsets), spans),
    }
