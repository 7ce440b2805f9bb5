"""Readers and writers for UTF-8 CSV files with a header and RFC 4180 quoting.

A quoted value may contain line breaks, so Spark reads each file in a single task. Large tables are
therefore written as multiple files, and the readers here split large files at record boundaries.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sensorlake.functions.evaluation import let
from sensorlake.schemas import RAW_EXPORT_SCHEMA
from sensorlake.session import estimate_size_bytes
from sensorlake.sources.splitting import (
    RecordSyntax,
    split_records,
    get_max_whole_file_bytes,
)
from sensorlake.sources.tables import empty_dataframe

# The column that holds the raw text of a record that failed to parse.
CORRUPT_RECORD_COLUMN = "registro"

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Disable column pruning so that headers and field counts are validated regardless of which columns a query selects.
_READING = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "columnPruning": False,
}

_RAW_RECORD_SCHEMA = StructType(
    [*RAW_EXPORT_SCHEMA, StructField(CORRUPT_RECORD_COLUMN, StringType())]
)


def write_csv(
    rows: DataFrame, path: str, separator: str = ",", rows_per_file: int = 2_000_000
) -> None:
    """Write CSV files to a new directory. Strings are written as is; dates and timestamps use ISO format.

    With a multi-character separator all values are quoted, since a value might end with part of the separator.
    """
    writer = rows.write.options(
        **_WRITE_OPTIONS, sep=separator, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, quoteAll=len(separator) > 1)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read CSV files whose header must match ``schema``. Empty fields are null; a malformed record fails the job.

    Large files are split across tasks, even if their values contain line breaks.
    """
    strict_options = {"sep": separator, "mode": "FAILFAST"}
    max_bytes = get_max_whole_file_bytes(spark)
    df = spark.read.schema(schema).options(**_READING, **strict_options).csv(path)
    if estimate_size_bytes(df) <= max_bytes:
        return df
    parsed = F.from_csv(
        "texto", schema.toDDL(), {"escape": _CSV_OPTIONS["escape"], **strict_options}
    )
    large_files_df = _read_large_file_records(spark, path, schema, separator).select(
        F.inline(F.array(parsed))
    )
    return (
        df.filter(F.col("_metadata.file_size") <= max_bytes)
        .select("*")
        .union(large_files_df)
    )


def read_model_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a semicolon-separated model table. The model has no nulls, so empty fields become empty strings."""
    return read_csv(spark, path, schema, ";").fillna("")


def read_raw_files(
    spark: SparkSession, file_sizes: dict[str, int], single_line: bool = False
) -> DataFrame:
    """Read the CSV files of a raw export, given as a path-to-size mapping. ``archivo`` holds the source file path.

    ``registro`` holds the raw text of records with a wrong field count or an unparseable number, and is otherwise null.
    Large files are split across tasks, in a single pass if ``single_line`` guarantees that no value has a line break.
    """
    max_bytes = get_max_whole_file_bytes(spark)
    native_paths = []
    large_paths = []
    for path, size in file_sizes.items():
        (native_paths if single_line or size <= max_bytes else large_paths).append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        )
    records_df = empty_dataframe(
        spark, StructType([*_RAW_RECORD_SCHEMA, StructField("archivo", StringType())])
    )
    if native_paths:
        reader = spark.read.schema(_RAW_RECORD_SCHEMA).options(
            **_READING, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
        )
        records_df = records_df.union(
            _recover_corrupt_records(
                reader.csv(native_paths, multiLine=not single_line),
                "_metadata.file_path",
            )
        )
    if large_paths:
        split_df = _read_large_file_records(spark, large_paths, RAW_EXPORT_SCHEMA, ",")
        parsed_df = split_df.select(
            F.inline(F.array(_parse_raw_record(F.col("texto")))), "archivo"
        )
        records_df = records_df.union(_recover_corrupt_records(parsed_df, "archivo"))
    return records_df


def _read_large_file_records(
    spark: SparkSession, paths: str | list[str], schema: StructType, separator: str
) -> DataFrame:
    """Return ``texto`` and ``archivo`` for each data record, validating the header against the schema."""
    # Match complete fields followed by an unterminated quoted field. A quote only opens at the start of a field.
    open_quote_pattern = r'"(?:[^"]++|"")*+'
    unterminated_pattern = rf'(?s)\A(?>(?:{open_quote_pattern}"|(?!")).*?{re.escape(separator)})*+{open_quote_pattern}\z'
    records_df = split_records(
        spark,
        paths,
        RecordSyntax(
            "\n", lambda line: line.contains('"') & line.rlike(unterminated_pattern)
        ),
    )
    text = F.rtrim("texto", F.lit("\r"))
    is_valid_header = (
        F.lower(F.replace(text, F.lit('"'))) == separator.join(schema.names).lower()
    )
    header_error = F.raise_error(
        F.concat(F.lit("The CSV header does not conform to the schema: "), "archivo")
    )
    is_data = (
        F.when(F.col("numero") > 0, text != "")
        .when(is_valid_header, False)
        .otherwise(header_error)
    )
    return records_df.filter(is_data).select(text.alias("texto"), "archivo")


def _parse_raw_record(text: Column) -> Column:
    return F.from_csv(
        text,
        _RAW_RECORD_SCHEMA.toDDL(),
        {
            "escape": _CSV_OPTIONS["escape"],
            "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        },
    )


def _recover_corrupt_records(records_df: DataFrame, file_column: str) -> DataFrame:
    original = F.array(F.struct(*_RAW_RECORD_SCHEMA.names))
    recovered = F.when(
        F.col(CORRUPT_RECORD_COLUMN).isNotNull(),
        _reparse_by_line(F.col(CORRUPT_RECORD_COLUMN)),
    )
    return records_df.select(
        F.inline(F.coalesce(recovered, original)), F.col(file_column).alias("archivo")
    )


def _reparse_by_line(text: Column) -> Column:
    """Reparse a corrupt record line by line. Return null if none of its lines is a valid record.

    This recovers the lines that an unterminated quote merged into a single record.
    """
    parsed = F.transform(F.array_remove(F.split(text, r"\r?\n"), ""), _parse_raw_record)
    return let(
        parsed,
        lambda records: F.when(
            F.exists(records, lambda record: record[CORRUPT_RECORD_COLUMN].isNull()),
            records,
        ),
    )
