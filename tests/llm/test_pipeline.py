"""Test the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    words_of,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "sources",
    "row",
    "rest",
    "document",
    "n_removed",
    "taken",
    "a.b",
)


def run(spark, rows, data_dir):
    docs = spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in rows], SCHEMA
    ).coalesce(2)
    docs = docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_outputs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    return [df.collect() for df in stage_outputs]


def test_pipeline_applies_every_stage(spark, tmp_path):
    shared_passage = generate_text(999, 60, "ök")
    clean_rows = [
        (
            n,
            generate_text(n, 120, ["ka", "ök"][n % 2]),
            ["ka", "ök"][n % 2],
            ["a", "b", None][n % 3],
        )
        for n in range(60)
    ]
    dirty_rows = [
        (60, None, "ka", "a"),
        (61, "12 34", None, "a"),
        (62, clean_rows[0][1], "ka", "b"),
        (63, replace_random_words(clean_rows[1][1], 1, 0), None, None),
        (64, f"{shared_passage} {generate_text(64, 90, 'ök')}", "ök", "a"),
        (65, f"{generate_text(65, 90, 'ök')} {shared_passage}", "ök", "a"),
        (66, shared_passage, "ök", "a"),
        (None, generate_text(67, 120), "ka", "a"),
        clean_rows[2],
    ]
    language_filtered, near_deduped, substring_deduped, mixed, tokenized = run(
        spark, clean_rows + dirty_rows, tmp_path
    )

    def count_by_doc_id(rows):
        return Counter(row.doc_id for row in rows)

    assert count_by_doc_id(language_filtered) == Counter(
        [*range(60), 2, 62, 63, 64, 65, 66, None]
    )
    assert count_by_doc_id(near_deduped) == Counter([*range(60), 64, 65, 66, None])
    unchanged_texts = {
        row[0]: row[1] for row in [*clean_rows, dirty_rows[4], dirty_rows[7]]
    }
    assert {row.doc_id: row.text for row in substring_deduped} == unchanged_texts | {
        65: generate_text(65, 90, "ök") + " "
    }
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"}
        for row in substring_deduped
    )

    words_by_source = Counter()
    for row in mixed:
        words_by_source[row.source] += len(row.text.split())
    total_words = sum(len(row.text.split()) for row in substring_deduped)
    assert set(mixed) < set(substring_deduped)
    assert all(
        abs(words_by_source[source] - total_words * weight / 8) < 80
        for source, weight in (("a", 5), ("b", 2), (None, 1))
    )
    assert count_by_doc_id(tokenized) == count_by_doc_id(mixed) and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in tokenized
    )


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    assert run(spark, [], tmp_path) == [[]] * 5


def test_each_stage_handles_edge_cases_in_isolation(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    docs = spark.createDataFrame([*rows, rows[3]], SCHEMA).coalesce(2)
    *text_outputs, tokenized = (
        stage(spark, docs, "").collect() for _, stage in corpus_pipeline.STAGES
    )
    language_filtered, near_deduped, substring_deduped, mixed = (
        Counter(row.text for row in output) for output in text_outputs
    )

    texts = [*EDGE_CASE_TEXTS, long_text, EDGE_CASE_TEXTS[3]]
    assert language_filtered == Counter(
        text for text in texts if any(map(str.isalpha, text or ""))
    )
    assert (near_deduped, substring_deduped, mixed) == (
        Counter(set(texts)),
        Counter(texts),
        Counter(filter(words_of, texts)),
    )
    assert len(tokenized) == len(texts) and all(row.round_trip for row in tokenized)
