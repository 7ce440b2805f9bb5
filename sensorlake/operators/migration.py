"""Migrate relational rows to documents: assign opaque ids, remap references, parse dates and drop legacy codes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from sensorlake.functions.documents import document_id
from sensorlake.functions.evaluation import evaluate_once
from sensorlake.functions.text import length_prefixed_concat
from sensorlake.functions.times import format_iso_time, parse_iso_time
from sensorlake.operators.skew import get_max_rows_per_key, lookup_join
from sensorlake.schemas import (
    DIMENSIONS,
    PARENT_TABLES,
    Model,
    to_document_field,
    foreign_keys,
)
from sensorlake.session import get_shuffle_partitions

LEGACY_FIELDS = tuple(to_document_field(column) for column in ("id", *PARENT_TABLES))


def to_export_format(df: DataFrame) -> DataFrame:
    """Convert a model table to its JSON export format, with keys renamed to codes and timestamps as ISO strings."""
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TimestampNTZType()
    ]
    columns = {
        name: format_iso_time(F.col(name)) if name in timestamp_columns else F.col(name)
        for name in df.columns
    }
    return df.select(
        *(column.alias(to_document_field(name)) for name, column in columns.items())
    )


def assign_document_ids(
    documents: DataFrame, collection: str, key: str = "codigo"
) -> DataFrame:
    """Prepend an ``_id`` column derived from a unique ``key``. Ids are stable when other rows are added or removed."""
    return documents.select(document_id(collection, F.col(key)).alias("_id"), "*")


def assign_ids_by_content(
    documents: DataFrame, collection: str, content_columns: Sequence[str]
) -> DataFrame:
    """Prepend a deterministic ``_id`` to rows without a key. Each duplicate gets its own id.

    The id is derived from ``content_columns``, which must determine all other columns, and the row's
    index among its duplicates. Duplicates are counted and then regenerated, with hot keys split across
    tasks, because a window would send all of a key's rows to a single task.
    """
    spark = documents.sparkSession
    columns = documents.columns
    rows_per_task = get_max_rows_per_key(spark)
    copy_count = F.col("_copies")
    start_index = F.col("_first")
    counts = documents.groupBy(*columns).agg(F.count("*").alias("_copies"))
    unskewed = counts.filter(copy_count <= rows_per_task).withColumn("_first", F.lit(1))
    skewed = (
        counts.filter(copy_count > rows_per_task)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), copy_count, F.lit(rows_per_task)))
        )
        .repartition(get_shuffle_partitions(spark), *columns, "_first")
    )
    copy_index = F.explode(
        F.sequence(start_index, F.least(start_index + (rows_per_task - 1), copy_count))
    )
    key = length_prefixed_concat(*map(F.col, (*content_columns, "_copy")))
    numbered = unskewed.unionByName(skewed).withColumn("_copy", copy_index)
    return numbered.select(document_id(collection, key).alias("_id"), *columns)


def remap_reference(children: DataFrame, parents: DataFrame, field: str) -> DataFrame:
    """Set ``field``, such as ``zona_id``, to the ``_id`` of the parent matching the child's ``zona_codigo``.

    Unmatched children keep their existing value, or get null. A duplicate parent code fails the job,
    since there is no row order to resolve the ambiguity.
    """
    join_key = to_document_field(field)
    error = F.raise_error(
        F.concat(
            F.lit(f"Several parents for {join_key} = "), F.col(join_key).cast("string")
        )
    )
    parent_ids = (
        parents.select(F.col("codigo").alias(join_key), "_id")
        .filter(F.col(join_key).isNotNull())
        .groupBy(join_key)
        .agg(F.when(F.count("*") == 1, F.min("_id")).otherwise(error).alias("_parent"))
    )
    new_value = (
        F.coalesce("_parent", field) if field in children.columns else F.col("_parent")
    )
    joined = lookup_join(children, parent_ids, [join_key], "left", derived_from=parents)
    return joined.select(
        *(name for name in children.columns if name != field), new_value.alias(field)
    )


def remap_references(
    documents: DataFrame, collection: str, parents: Model
) -> DataFrame:
    """Apply `remap_reference` to every foreign key of a collection, in one pass if the parent tables are small."""
    for field, parent in foreign_keys(collection).items():
        documents = remap_reference(documents, parents[parent], field)
    return documents


def identify_dimensions(exported: Model) -> dict[str, DataFrame]:
    """Assign an ``_id`` to every document in the five exported dimension collections."""
    return {name: assign_document_ids(exported[name], name) for name in DIMENSIONS}


def coerce_dates(documents: DataFrame, field: str = "fecha") -> DataFrame:
    """Parse ISO strings to UTC timestamps, keeping the raw value in ``<field>_texto`` and the status in ``estado``."""
    raw_value = F.col(f"{field}_texto")
    status = (
        F.when(raw_value.isNull(), "missing")
        .when(F.col(field).isNull(), "invalid")
        .otherwise("ok")
    )
    return (
        documents.withColumnRenamed(field, f"{field}_texto")
        .select("*", evaluate_once(**{field: parse_iso_time(raw_value)}))
        .withColumn("estado", status)
    )


def drop_fields(
    documents: DataFrame, fields: Iterable[str] = LEGACY_FIELDS
) -> DataFrame:
    """Drop the given fields (the legacy codes by default). Missing fields are ignored."""
    return documents.drop(*fields)


def with_parent_names(
    documents: DataFrame, collections: Model, ancestors: bool = False
) -> DataFrame:
    """For each ``x_id`` reference, add the referenced document's name as ``x_nombre``, or null if unmatched.

    If ``ancestors`` is true, also resolve the parents' references recursively.
    """
    for field in [name for name in documents.columns if name in PARENT_TABLES]:
        collection = collections[PARENT_TABLES[field]]
        parents = (
            with_parent_names(collection, collections, ancestors)
            if ancestors
            else collection
        )
        ancestor_columns = [
            name for name in parents.columns if name not in collection.columns
        ]
        parent_names = parents.select(
            F.col("_id").alias(field),
            F.col("nombre").alias(f"{field.removesuffix('_id')}_nombre"),
            *ancestor_columns,
        )
        documents = lookup_join(
            documents, parent_names, [field], "left", derived_from=collection
        )
    return documents
