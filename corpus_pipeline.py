"""Corpus pipeline: language filtering, near-deduplication, substring deduplication, source mixing and tokenisation.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output is
checkpointed to Parquet, so a failure loses at most one stage. All stages except the last preserve the
input columns. Texts are never truncated, and empty input produces empty output.

    spark-submit --py-files sensorlake.zip corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.bpe import encode_texts
from sensorlake.llm.frames import column_named
from sensorlake.llm.language_id import fit_language_model, filter_by_language_score
from sensorlake.llm.mixing import apply_mix, plan_mix
from sensorlake.llm.near_dedup import drop_near_duplicates
from sensorlake.llm.queries import SOURCE_WEIGHTS, default_ranks_path
from sensorlake.llm.suffix_dedup import remove_repeated_bytes
from sensorlake.llm.text_statistics import word_counts
from sensorlake.session import start_session
from sensorlake.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop documents where no language covers half of the words.

    Texts that are null or contain no letters are dropped. If no row has a ``lang``, only those are dropped.
    Duplicate rows get the same result, long texts are scored in full, and empty input produces empty output.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle similarity, applied transitively).

    Texts that are null or have no words never match and are kept. Null ids sort last, and duplicate rows are
    reduced to one. Long texts are compared on all shingles, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and drop documents left with no words.

    Unmodified texts are kept, even if null or empty. ``n_chars`` is recomputed. Duplicate rows are not matched
    against each other, long texts are searched in full, and empty input produces empty output.
    """
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    deduped_df = remove_repeated_bytes(packed_df, whole_characters=True)
    text = F.col("kept_bytes").cast("string")
    df = deduped_df.filter(
        (F.col("n_removed") == 0) | text.rlike(r"[^\x09-\x0D ]")
    ).select("rest.*", text.alias("text"))
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return df.select(*map(column_named, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with source weights cycling through 5, 2 and 1, emitting up to three copies of each.

    Null is treated as a separate source, and documents without words are excluded. Duplicate rows are counted
    separately, long documents are never split, and empty input produces empty output.
    """
    packed_df = docs.select(
        "doc_id",
        "text",
        F.array("source").alias("sources"),
        F.struct("*").alias("document"),
    )
    counts_df = word_counts(packed_df)
    mixed_df = apply_mix(counts_df.drop("text"), plan_mix(counts_df, SOURCE_WEIGHTS))
    return mixed_df.select("document", F.explode("taken_for")).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input text).

    Null texts are treated as empty, long texts are encoded in full, and duplicate rows are preserved. Empty input
    produces empty output.
    """
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), default_ranks_path(), round_trip=True
    )
    is_lossless = F.col("decoded") == F.coalesce(
        F.col("text").cast("binary"), F.lit(b"")
    )
    token_count = F.size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "token_ids",
        token_count.alias("n_tokens"),
        is_lossless.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage writes to a new directory under ``out_dir``, which defaults to a path in the shared scratch space.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir, arguments.out_dir)
