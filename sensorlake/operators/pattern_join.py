"""Join texts to LIKE patterns using an n-gram index instead of a cross join.

A matching text contains every n-gram of the pattern's literal segments. Each pattern is therefore indexed by its
n-gram that occurs in the fewest texts, and evaluated only against the candidates from an equi-join on that n-gram.
Texts and patterns are padded with boundary markers, so n-grams also capture prefixes and suffixes, and a
wildcard-only pattern still has an n-gram.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import matches_pattern
from sensorlake.operators.grouping import first_per_group
from sensorlake.operators.skew import lookup_join
from sensorlake.sources.scratch import spill_to_parquet

_MAX_NGRAM_LENGTH = 8
_BOUNDARY_MARKER = "\x02"


def find_pattern_matches(texts_df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Return distinct (``texto``, ``patron``) pairs where the pattern matches the entire text. Nulls never match."""
    return find_candidate_matches(texts_df, patterns_df).filter(
        matches_pattern(F.col("texto"), F.col("patron"))
    )


def find_candidate_matches(texts_df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Return (``texto``, ``patron``) pairs where the text contains the pattern's rarest n-gram."""
    literals = F.split(_add_boundary_markers("patron"), "[%_]")
    ngram_length = F.least(
        F.array_max(F.transform(literals, lambda literal: F.length(literal))),
        F.lit(_MAX_NGRAM_LENGTH),
    )
    patterns_df = spill_to_parquet(
        patterns_df.select("patron")
        .dropna()
        .distinct()
        .withColumn("length", ngram_length)
    )
    ngram_lengths = patterns_df.agg(F.collect_set("length")).first()[0] or [1]

    ngrams = F.concat(
        *(
            _extract_ngrams("texto", F.lit(ngram_length), ".")
            for ngram_length in ngram_lengths
        )
    )
    text_ngrams_df = spill_to_parquet(
        texts_df.select("texto")
        .distinct()
        .select("texto", F.explode(ngrams).alias("gram"))
    )
    pattern_ngrams_df = patterns_df.select(
        "patron",
        F.explode(_extract_ngrams("patron", F.col("length"), "[^%_]")).alias("gram"),
    )
    frequencies_df = lookup_join(
        pattern_ngrams_df,
        spill_to_parquet(text_ngrams_df.groupBy("gram").count()),
        ["gram"],
        "left",
    )
    rarest_df = first_per_group(
        frequencies_df, ["patron"], F.asc_nulls_first("count"), "gram"
    ).dropna()
    return lookup_join(
        text_ngrams_df, spill_to_parquet(rarest_df.select("gram", "patron")), ["gram"]
    ).select("texto", "patron")


def _add_boundary_markers(column: str) -> Column:
    return F.concat(F.lit(_BOUNDARY_MARKER), column, F.lit(_BOUNDARY_MARKER))


def _extract_ngrams(column: str, length: Column, char_class: str) -> Column:
    """Extract the distinct n-grams of ``length`` characters matching ``char_class``, after adding boundary markers."""
    ngram_regex = F.concat(
        F.lit(f"(?s)(?=({char_class}{{"), length.cast("string"), F.lit("}))")
    )
    return F.array_distinct(
        F.regexp_extract_all(_add_boundary_markers(column), ngram_regex, 1)
    )
