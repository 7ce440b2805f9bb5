"""Test the built-in queries on the sample tables against SQL, brute-force references or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from sensorlake.cli import get_module_commands, main
from sensorlake.llm import queries
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_marked_runs,
    generate_text,
    reference_repeated_units,
    reference_importance_resampling,
    reference_run_report,
    words_of,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Synthetic rows, including duplicates and nulls in every column.
TEXTS = [*EDGE_CASE_TEXTS, *[generate_text(1, 80)] * 2, generate_text(2, 30_000)]
EDGE_CASE_TABLES = {
    "documents": [
        (n or None, text, [None, "ka"][n % 2], [None, "", "a"][n % 3])
        for n, text in enumerate(TEXTS)
    ]
    * 2,
    "labels": [(None, 1), (1, None), (3, 0), (9, 1), (9, 1), (99, 0)],
    "benchmark": [(None, "x"), (1, None), (2, ""), *[(3, generate_text(1, 20))] * 2],
    "pages": [
        (None, None),
        (1, ""),
        *[(2, "http://a.net/")] * 2,
        (3, "://org/fr/"),
        (4, "x://" + "y" * 9_000),
    ],
    "embeddings": [
        (None, [1.0]),
        (0, None),
        (50, [1.0, 2.0]),
        *[(1, [2.0, 1.0])] * 2,
        (100, [0.0, None]),
        (2, [3.0]),
    ],
}


@pytest.fixture(scope="module", params=[EDGE_CASE_TABLES, {}], ids=["odd", "empty"])
def unusual(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unusual")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(request.param.get(name, []), schema).coalesce(
            1
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), request.param


@pytest.mark.parametrize(
    "query", get_module_commands(queries).values(), ids=get_module_commands(queries)
)
def test_query_row_counts_on_edge_case_and_empty_tables(spark, unusual, query):
    data_dir, tables = unusual
    expected_counts = {
        queries.url_verdicts: len(tables.get("pages", [])),
        queries.similar_vectors: bool(tables),
    }
    assert len(query(spark, data_dir).collect()) == expected_counts.get(
        query, len(tables.get("documents", []))
    )


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.rule_verdicts, queries.RULE_COUNTS_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.repeated_words, queries.REPEATED_WORDS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, larger_sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{larger_sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert_rows(
            query(spark, larger_sample_dir).select(*expected.columns),
            expected.fetchall(),
        )


def test_language_accuracy_on_held_out_documents(spark, larger_sample_dir):
    result = (
        queries.document_languages(spark, larger_sample_dir)
        .toPandas()
        .merge(table(larger_sample_dir, "documents"))
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


def test_quality_recall_per_class_on_held_out_documents(spark, larger_sample_dir):
    scored = (
        queries.quality_scores(spark, larger_sample_dir)
        .toPandas()
        .merge(table(larger_sample_dir, "labels"))
    )
    for quality, rows in scored[scored.held_out].groupby("quality"):
        assert (rows.predicted == quality).mean() > 0.9


def test_source_mix_meets_target_sizes(spark, larger_sample_dir):
    mixed = (
        queries.source_mix(spark, larger_sample_dir)
        .toPandas()
        .merge(table(larger_sample_dir, "documents"))
    )
    assert list(mixed["size"]) == [len(words_of(text)) for text in mixed.text]
    sources = mixed.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    weights = np.resize([5, 2, 1], len(sources))
    assert list(sources.target) == pytest.approx(
        list(mixed["size"].sum() * weights / weights.sum())
    )
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.02)


def test_all_pages_are_classified_and_model_agrees_with_rules(spark, sample_dir):
    classified = queries.url_verdicts(spark, sample_dir).toPandas()
    assert len(classified) == len(table(sample_dir, "pages")) and set(
        classified.verdict
    ) == {"allow", "block"}
    rule_matches = classified.dropna(subset="rule")
    assert (
        (rule_matches.block_score > 0.5) == (rule_matches.verdict == "block")
    ).mean() > 0.95


def test_repeated_bytes_match_brute_force(spark, sample_dir):
    rows = list(
        table(sample_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    expected = []
    for (doc_id, _), (units, mask) in zip(
        rows, reference_repeated_units(rows, 50, by_words=False)
    ):
        kept_bytes = bytes(byte for byte, removed in zip(units, mask) if not removed)
        expected.append(
            (
                doc_id,
                len(units),
                sum(mask),
                len(find_marked_runs(mask)),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(queries.repeated_bytes(spark, sample_dir), expected)


def test_cli_tokenization_round_trips_every_text(spark, sample_dir, tmp_path):
    main(
        ["token_digests", sample_dir, "--save", str(tmp_path / "digests.parquet")],
        get_module_commands(queries),
    )
    result = table(tmp_path, "digests").merge(
        table(sample_dir, "documents"), how="right"
    )
    assert list(result.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in result.text
    ]


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, larger_sample_dir):
    embeddings = table(larger_sample_dir, "embeddings")
    ids, vectors = embeddings.vec_id.to_numpy(), np.stack(embeddings.embedding).astype(
        float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[i], neighbour_id)
        for i in query_indices
        for neighbour_id in ids[np.argsort(-vectors @ vectors[i])[1:6]]
    }
    result = queries.similar_vectors(spark, larger_sample_dir).collect()
    assert len(result) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.9 * len(expected)


def test_importance_sample_matches_brute_force(spark, sample_dir):
    rows = list(
        table(sample_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    expected = reference_importance_resampling(
        rows, table(sample_dir, "benchmark").text, range(1, 2), 10_000, 10, 2024
    )
    assert_rows(queries.importance_sample(spark, sample_dir), expected)


def test_periodic_runs_match_brute_force(spark, sample_dir):
    expected = [
        reference_run_report(row.doc_id, words_of(row.text))
        for row in table(sample_dir, "documents").itertuples()
    ]
    assert_rows(queries.periodic_runs(spark, sample_dir), expected)
