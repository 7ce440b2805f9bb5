"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_ids, encode_texts
from sensorlake.llm.queries import default_ranks_path, token_digests
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\r\n", "'s", "'ll", "the", *"\t\u00a0\x1c'Z9.é"]
)


def load_tokenizer_pair(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer(rank_file), reference


@pytest.fixture(scope="module")
def tokenizers():
    return load_tokenizer_pair(Path(default_ranks_path()).read_bytes())


def assert_tokenizers_agree(tokenizers, texts):
    tokenizer, reference = tokenizers
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            FRAGMENTS | st.text(st.characters(max_codepoint=0x7FF), max_size=5)
        ).map("".join),
        max_size=4,
    )
)
def test_matches_tiktoken_on_arbitrary_text(tokenizers, texts):
    assert_tokenizers_agree(tokenizers, texts)


def test_matches_tiktoken_on_assigned_code_points(tokenizers):
    assigned_chars = [
        chr(code) for code in range(0x3400) if unicodedata.category(chr(code)) != "Cn"
    ]
    assert_tokenizers_agree(
        tokenizers,
        [f"a{character}'s {character} 1{character}." for character in assigned_chars],
    )


def test_matches_tiktoken_on_long_pretokens(tokenizers):
    letters = "".join(random.Random(0).choices("abeht", k=20_000))
    runs = ["a" * 20_001, "=" * 5_003, " " * 3_000 + "x", "\U0001f600" * 2_000]
    assert_tokenizers_agree(tokenizers, [letters, *runs, "<|endoftext|>"])


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_on_vocabularies_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    assert_tokenizers_agree(
        load_tokenizer_pair(rank_file),
        ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(300)],
    )


def test_encode_decode_round_trip(spark, tokenizers):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000, "жи")]),
        (None, "same"),
        (None, "same"),
    ]
    encoded_df = encode_texts(
        documents(spark, rows, "Token_Ids", "other"), default_ranks_path()
    )
    expected = [
        (
            *row,
            "mine",
            tokenizers[1].encode_ordinary(row[1] or ""),
            (row[1] or "").encode(),
        )
        for row in rows
    ]
    assert_rows(decode_ids(encoded_df, default_ranks_path()), expected)
    assert (
        encode_texts(
            documents(spark, []), default_ranks_path(), round_trip=True
        ).collect()
        == []
    )


def test_unknown_ids_decode_to_null(tokenizers):
    ids = pa.array([[64], [64, 50_256], [-1], [None], None, []], pa.list_(pa.int32()))
    assert tokenizers[0].decode(ids).to_pylist() == [b"a", None, None, None, b"", b""]


def test_token_digests_match_tiktoken(spark, tokenizers, sample_dir):
    expected = []
    for doc_id, text in (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = tokenizers[1].encode_ordinary(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(token_digests(spark, sample_dir), expected)
