"""Classify URLs as allowed or blocked using rules, falling back to boosted trees trained on lexical URL features.

Parsing, rule matching, feature extraction, training and scoring all use built-in Spark functions only.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from sensorlake.llm.frames import other_columns, create_local_table
from sensorlake.operators.skew import lookup_join
from sensorlake.sources.scratch import spill_to_parquet

ALLOW, BLOCK = "allow", "block"

# Captures the host, path, query and fragment after the first "://".
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)(.*)"
# Number of hash slots for suffixes. Bounds the lookup table size regardless of suffix cardinality.
_SUFFIX_SLOTS = 4096
# Pseudo-count for smoothing a suffix's block rate towards a 50% prior. Slots with fewer URLs than this keep
# the prior, to avoid leaking a URL's own label into its features.
_SUFFIX_PRIOR_URLS = 10
# Features are integers. Values above this limit are binned on a log scale, leaving a few hundred bins per feature.
_LINEAR_BIN_LIMIT = 128
_BINS_PER_DOUBLING = 16
# Rule lists up to this size are evaluated in a single expression to avoid a join.
_MAX_INLINE_RULES = 32


class Rule(NamedTuple):
    """A ``verdict`` for URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Trained boosted trees and the percentage of blocked URLs per suffix type and hash slot."""

    trees: BoostedTrees
    suffix_percents: list[list[int]]


def match_rules(pages: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and that rule's ``verdict``.

    ASCII letters in the host are lowercased. Host and path are empty if the URL is null or has no ``://``, and long
    URLs are never truncated. Rule and verdict are null if no rule matches; ties on length are broken by list order.
    Rules can also be a DataFrame of any size with the fields of `Rule`, in which case ties are broken lexicographically.
    """
    parsed = pages.withColumns({"host": _host(), "path": _part(2)})
    if isinstance(rules, DataFrame):
        return _join_rules(parsed, rules.select(F.lit(0).alias("place"), *Rule._fields))
    if len(rules) > _MAX_INLINE_RULES:
        schema = "place int, verdict string, host string, path string"
        indexed_rules = enumerate(rules)
        return _join_rules(
            parsed,
            create_local_table(
                pages.sparkSession,
                schema,
                [(index, *rule) for index, rule in indexed_rules],
            ),
        )

    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed.withColumns(
        {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}
    )


def _join_rules(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules with equi-joins: first on host suffix, then on path prefixes of the lengths that suffix's rules use."""
    rules = spill_to_parquet(
        rules.withColumnsRenamed({"host": "suffix", "path": "prefix"}).dropna()
    )
    prefix_lengths = spill_to_parquet(
        rules.groupBy("suffix").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    )
    max_labels = prefix_lengths.agg(F.max(_label_count("suffix"))).first()[0] or 1

    label_counts = F.sequence(
        F.lit(1), F.least(_label_count("host"), F.lit(max_labels))
    )
    suffixes = F.explode(
        F.transform(
            label_counts,
            lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
        )
    )
    prefixes = F.explode(F.transform("lengths", lambda length: F.left("path", length)))
    host_matches = lookup_join(
        parsed.select("host", "path", suffixes.alias("suffix")),
        prefix_lengths,
        ["suffix"],
    )
    matches = lookup_join(
        host_matches.select("host", "path", "suffix", prefixes.alias("prefix")),
        rules,
        ["suffix", "prefix"],
    )

    rule = F.concat("suffix", "prefix")
    best_match = F.min(
        F.struct(-F.length(rule), "place", rule.alias("rule"), "verdict")
    ).alias("best")
    longest_matches = spill_to_parquet(
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.verdict")
    )
    packed_rows = parsed.select(
        "host", "path", F.struct(*other_columns(parsed, "rule", "verdict")).alias("row")
    )
    return lookup_join(packed_rows, longest_matches, ["host", "path"], "left").select(
        "row.*", "rule", "verdict"
    )


def _label_count(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1


def fit_url_model(labelled: DataFrame, trees: int = 10, depth: int = 3) -> UrlModel:
    """Train on every ``url`` with a non-null ``verdict``. With no labelled rows, the model allows all URLs."""
    training_df = labelled.filter(F.col("verdict").isNotNull()).select(
        "url", (F.col("verdict") == BLOCK).alias("label")
    )
    block_percent = (
        100
        * (F.count_if("label") + _SUFFIX_PRIOR_URLS / 2)
        / (F.count("*") + _SUFFIX_PRIOR_URLS)
    )
    slots = training_df.select(
        "label", F.posexplode(F.array(*_suffix_slots())).alias("kind", "slot")
    )
    suffix_percents = [[50] * _SUFFIX_SLOTS for _ in _suffix_slots()]
    slot_stats = slots.groupBy("kind", "slot").agg(
        block_percent.cast("int"), F.count("*").alias("urls")
    )
    for kind, slot, value, _ in slot_stats.filter(
        F.col("urls") >= _SUFFIX_PRIOR_URLS
    ).collect():
        suffix_percents[kind][slot] = value
    return UrlModel(
        fit_boosted_trees(
            training_df.select("label", _features(suffix_percents)), trees, depth
        ),
        suffix_percents,
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `match_rules` columns and ``block_score``, the model's predicted block probability.

    If no rule matches, ``verdict`` is block when the score exceeds ``threshold`` and allow otherwise. A null URL is
    scored as an empty string, rows are classified independently, and empty input produces empty output.
    """
    matched = match_rules(pages, rules)
    row_struct = F.struct(*other_columns(matched, "block_score")).alias("row")
    features_df = matched.select(row_struct, _features(model.suffix_percents))
    scored = features_df.select(
        "row.*", model.trees.probability("features").alias("block_score")
    )
    predicted_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _url() -> Column:
    return F.coalesce("url", F.lit(""))


def _part(number: int) -> Column:
    return F.regexp_extract(_url(), _URL_PARTS_PATTERN, number)


def _host() -> Column:
    return F.translate(_part(1), string.ascii_uppercase, string.ascii_lowercase)


def _suffix_slots() -> list[Column]:
    """Return hash slots for the path's last directory and file extension, and the host's last one and two labels."""
    directory, extension = (
        F.regexp_extract(_part(2), pattern, 1)
        for pattern in (r"/([^/]*+)/[^/]*+\z", r"\.([^./]*+)\z")
    )
    suffixes = (
        directory,
        extension,
        F.substring_index(_host(), ".", -1),
        F.substring_index(_host(), ".", -2),
    )
    return [F.pmod(F.hash(suffix), F.lit(_SUFFIX_SLOTS)) for suffix in suffixes]


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` from its character frequencies, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.when(
        text != "",
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term),
    ).otherwise(0.0)


def _features(suffix_percents: Sequence[Sequence[int]]) -> Column:
    url, host, path, query, fragment = _url(), *map(_part, (1, 2, 3, 4))

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_percent(text: Column) -> Column:
        return (
            100.0 * count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))
        )

    lookup_tables = (
        F.from_json(F.lit(str(list(percents))), "array<int>")
        for percents in suffix_percents
    )
    features = [
        *(F.length(text) for text in (url, host, path, query, fragment)),
        count_matches(path, "/[^/]"),
        count_matches(host, r"\."),
        count_matches(host, "-"),
        digit_percent(url),
        digit_percent(host),
        16 * _entropy(url),
        count_matches(query, "[?&][^&]"),
        count_matches(url, "[%@_~=]"),
        *(table[slot] for table, slot in zip(lookup_tables, _suffix_slots())),
    ]
    return F.transform(F.array(*(value.cast("int") for value in features)), _bin).alias(
        "features"
    )


def _bin(value: Column) -> Column:
    log_bin = _LINEAR_BIN_LIMIT + _BINS_PER_DOUBLING * F.log2(value / _LINEAR_BIN_LIMIT)
    return F.when(value <= _LINEAR_BIN_LIMIT, value).otherwise(log_bin.cast("int"))
