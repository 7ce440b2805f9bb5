"""Readers and writers for JSON documents, stored as JSON Lines or as one array per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sensorlake.functions.evaluation import let
from sensorlake.session import estimate_size_bytes
from sensorlake.sources.splitting import (
    RecordSyntax,
    split_records,
    get_max_whole_file_bytes,
)

_BYTE_ORDER_MARK = "\ufeff"
# Matches a JSON string up to, but not including, its closing quote.
_OPEN_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+'


def write_json(documents_df: DataFrame, path: str) -> None:
    """Write JSON Lines files to a new directory. Unlike JSON arrays, they are splittable."""
    documents_df.write.json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files. A malformed document fails the job instead of producing a null row."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each contain exactly one array of documents. Any other content fails the job.

    A small file is parsed by a single task. A large one is split into its elements, regardless of line breaks.
    """
    files_df = spark.read.text(path, wholetext=True)
    max_bytes = get_max_whole_file_bytes(spark)
    content = F.btrim(F.col("value"), F.lit(_BYTE_ORDER_MARK))
    arrays_df = files_df.filter(F.col("_metadata.file_size") <= max_bytes).select(
        "_metadata.file_path", content.alias("array")
    )
    if estimate_size_bytes(files_df) > max_bytes:
        elements_df = split_records(
            spark,
            path,
            RecordSyntax("}", _ends_in_string, _bracket_depth_delta, depth=1),
        )
        arrays_df = arrays_df.union(
            elements_df.select("archivo", _wrap_record_as_array())
        )
    return arrays_df.select(
        F.inline(_documents(F.col("array"), F.col("file_path"), schema))
    )


def _documents(array_json: Column, file_path: Column, schema: StructType) -> Column:
    """Parse a JSON array of documents, failing the job if it is malformed.

    Spark's multi-line reader stops after a file's first value and would silently drop a second array.
    Wrapping the text in an object with a trailing sentinel field forces the parser to consume all of it.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"documents":'), array_json, F.lit(',"complete":true}')),
        StructType().add("documents", ArrayType(schema)).add("complete", "boolean"),
        {"mode": "FAILFAST", "allowSingleQuotes": "false"},
    )
    parse_error = F.raise_error(
        F.concat(F.lit("Not one array of JSON objects: "), file_path)
    )

    def extract_documents(parsed: Column) -> Column:
        is_valid = parsed["complete"] & F.forall(
            parsed["documents"], lambda document: document.isNotNull()
        )
        return F.when(is_valid, parsed["documents"]).otherwise(parse_error)

    return let(envelope, extract_documents)


def _ends_in_string(piece: Column) -> Column:
    return piece.rlike(rf'(?s)\A(?:[^"]++|{_OPEN_STRING_PATTERN}")*+"')


def _bracket_depth_delta(piece: Column) -> Column:
    with_delimiter = F.concat(piece, F.lit("}"))
    brackets = F.regexp_replace(
        with_delimiter, rf'(?s)(?:[^"\[\]{{}}]++|{_OPEN_STRING_PATTERN}"?)++', ""
    )
    return let(
        brackets,
        lambda chars: 2 * F.length(F.translate(chars, "]}", "")) - F.length(chars),
    )


def _wrap_record_as_array() -> Column:
    """Wrap a record of a split array in its own array. Return null if its delimiters are invalid for its position."""
    text = F.col("texto")
    is_first = F.col("numero") == 0
    prefix_pattern = F.when(is_first, r"\A\s*\[").otherwise(r"\A\s*,")
    element = F.when(
        F.rlike(text, prefix_pattern),
        F.concat(F.regexp_replace(text, prefix_pattern, F.lit("[")), F.lit("}]")),
    )
    array_end = F.when(
        F.rlike(text, F.when(is_first, r"\A\s*\[\s*]\s*\z").otherwise(r"\A\s*]\s*\z")),
        "[]",
    )
    return F.when(F.col("ultimo"), array_end).otherwise(element)
