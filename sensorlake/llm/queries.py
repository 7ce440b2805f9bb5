"""Predefined queries over a directory with ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each query applies one operator to a full table and returns a result for every row. Texts are returned as digests,
which is enough to compare two runs. Each ``*_SQL`` constant is the DuckDB reference query for a result, or for
those of its columns that are computed exactly.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.bpe import encode_texts
from sensorlake.llm.decontamination import ContainmentCriteria, find_contamination
from sensorlake.llm.importance import FeatureHashing, importance_resample
from sensorlake.llm.language_id import fit_language_model, identify_languages
from sensorlake.llm.mixing import apply_mix, plan_mix
from sensorlake.llm.near_dedup import near_duplicate_groups
from sensorlake.llm.near_links import SimilarityCriteria
from sensorlake.llm.nearest_neighbours import fit_index, nearest_neighbours
from sensorlake.llm.periodic_runs import (
    RunCriteria,
    collapse_periodic_runs,
    most_repeated_run,
)
from sensorlake.llm.quality_classifier import fit_quality_classifier, score_quality
from sensorlake.llm.quality_rules import apply_quality_rules, fit_quality_rules
from sensorlake.llm.quotas import cyclic_weights
from sensorlake.llm.substring_dedup import remove_repeated_words
from sensorlake.llm.suffix_dedup import remove_repeated_bytes
from sensorlake.llm.text_statistics import text_statistics, word_counts
from sensorlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    match_rules,
)
from sensorlake.operators.skew import lookup_join
from sensorlake.sources.scratch import materialize

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

_WORDS = r"""
words AS (SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents)"""


def default_ranks_path() -> str:
    """Return the path of the 50k byte-level BPE rank file, located via the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def _is_held_out() -> Column:
    """Flag the 25% of documents that are held out from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def _sha256(content: Column) -> Column:
    return F.sha2(F.coalesce(content.cast("binary"), F.lit(b"")), 256)


def _normalize_whitespace(text: str) -> Column:
    return F.trim(F.regexp_replace(text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on those that are not held out."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = fit_language_model(docs.filter(~_is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score the quality of every document, training on the labels that are not held out."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    model = fit_quality_classifier(
        docs,
        _table(spark, data_dir, "labels", "doc_id", "quality").filter(~_is_held_out()),
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2 and 1."""
    with_counts = word_counts(
        _table(spark, data_dir, "documents", "doc_id", "source", "text")
    )
    docs = materialize(with_counts.drop("text")).withColumn(
        "sources", F.array("source")
    )
    plan = plan_mix(docs, SOURCE_WEIGHTS)
    quotas = plan.sources.select(
        F.array("source").alias("sources"), "source_size", "target"
    )
    mixed = apply_mix(lookup_join(docs, quotas, ["sources"]), plan, seed)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the fixed limits and the anomaly score threshold."""
    statistics = materialize(
        text_statistics(_table(spark, data_dir, "documents", "doc_id", "text")).drop(
            "text"
        )
    )
    rules = fit_quality_rules(
        statistics, _table(spark, data_dir, "labels", "doc_id", "quality")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly"
    )


# Reference query for the columns up to and including ``base_failed``.
RULE_COUNTS_SQL = rf"""
WITH {_WORDS},
windows AS (
    SELECT doc_id, i FROM (SELECT doc_id, i, w[i:i + 2] AS key FROM words, unnest(range(1, len(w) - 1)) AS starts(i))
    QUALIFY count(*) OVER (PARTITION BY doc_id, key) > 1),
repeats AS (SELECT doc_id, count(DISTINCT i + range) AS covered FROM windows, range(3) GROUP BY doc_id),
lines AS (
    SELECT *, [l FOR l IN split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS l FROM words)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(l) - len(list_distinct(l)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM lines LEFT JOIN repeats USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked. URLs that match a rule serve as training labels for the rest."""
    pages = _table(spark, data_dir, "pages", "page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, fit_url_model(match_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """Summarize each document after removing the byte sequences that occur in earlier documents."""
    deduped = remove_repeated_bytes(
        _table(spark, data_dir, "documents", "doc_id", "text"), length
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        _sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Label every document with the smallest id in its connected component of near-duplicates."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicate_groups(docs, SimilarityCriteria(shingle_words, threshold))


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_WORDS},
shingles AS (
    SELECT DISTINCT doc_id, translate(shingle, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS shingle
    FROM (
        SELECT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
        FROM words WHERE len(w) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reach AS (SELECT doc_id, doc_id AS a FROM documents UNION SELECT doc_id, b FROM reach JOIN links USING (a))
SELECT doc_id, n AS n_shingles, min(a) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return encode_texts(
        docs, ranks_path or default_ranks_path(), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """Summarize each document after removing the word sequences that occur in earlier documents."""
    deduped = remove_repeated_words(
        _table(spark, data_dir, "documents", "doc_id", "text"), length
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(_normalize_whitespace("text")).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = f"""
WITH {_WORDS},
places AS (SELECT doc_id, generate_subscripts(w, 1) AS i, unnest(w) AS word FROM words),
windows AS (
    SELECT doc_id, i, list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS key
    FROM places),
repeats AS (SELECT doc_id, i FROM windows WHERE len(key) = 50 QUALIFY doc_id > min(doc_id) OVER (PARTITION BY key)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS remainder
    FROM places ANTI JOIN (SELECT doc_id, i + range AS i FROM repeats, range(50)) USING (doc_id, i) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, n_words - coalesce(n, 0) AS n_removed, sha256(coalesce(remainder, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""


def similar_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``every``."""
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding")
    queries = vectors.filter(F.col("vec_id") % every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return nearest_neighbours(vectors, queries, fit_index(vectors, k, tables=1), k)


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    longest_run: int = 1,
    percent: float = 10,
    seed: int = 2024,
) -> DataFrame:
    """Weight every document by its word-level similarity to the benchmark, and rank the sampled documents."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    target = _table(spark, data_dir, "benchmark", "text")
    resampled = importance_resample(
        docs,
        target,
        FeatureHashing(1, longest_run),
        percent,
        seed=seed,
        keep_text=False,
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def report_periodic_runs(
    docs: DataFrame, test: RunCriteria = RunCriteria()
) -> DataFrame:
    """Return each document's run count, its most repeated run, and digests of all runs and of the collapsed text."""
    with_runs = collapse_periodic_runs(docs.select("doc_id", "text"), test).withColumn(
        "best", most_repeated_run(F.col("runs"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        _sha256(F.array_join(lines, "")).alias("runs_sha256"),
        _sha256(_normalize_whitespace("collapsed")).alias("collapsed_sha256"),
    )


def periodic_runs(
    spark: SparkSession, data_dir: str, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Summarize each document's periodic runs and the text that remains after collapsing them."""
    return report_periodic_runs(
        _table(spark, data_dir, "documents", "doc_id", "text"),
        RunCriteria(min_words, min_repeats),
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 10, share: float = 1.0
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and the benchmark items they match."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    items = _table(spark, data_dir, "benchmark", "item_id", "text")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        docs, items, ContainmentCriteria(window_words, share=share)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_PLAIN_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH words AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS w, least(len(w), 10) AS size FROM benchmark),
windows AS (
    SELECT item, size, unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS wording
    FROM items WHERE size > 0),
spans AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS start,
           unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS wording
    FROM words, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list_distinct(list(item))) AS items
    FROM spans JOIN windows USING (size, wording), unnest(range(start, start + size)) AS covered(word) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
"""
