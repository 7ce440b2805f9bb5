"""Data-quality checks for integrity constraints, which Parquet does not enforce."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.grouping import union_by_name
from sensorlake.schemas import Model, foreign_keys

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
UNIQUE = "unique"

_MAX_ERROR_EXAMPLES = 5

# The unique keys of the relational model, other than each table's id.
UNIQUE_KEYS = {
    "departamentos": ("nombre",),
    "zonas": ("nombre",),
    "municipios": ("nombre", "departamento_id"),
    "estaciones": ("latitud", "longitud"),
    "sensores": ("nombre",),
}


class IntegrityError(ValueError):
    """Raised when data violates an integrity rule and is therefore not published."""


@dataclass(frozen=True)
class Required:
    """Require a column to be non-null."""

    column: str

    def breach(self) -> Column:
        """Return the violation type, or null if the row is valid."""
        return F.when(F.col(self.column).isNull(), "missing")


@dataclass(frozen=True)
class Length:
    """Require a string's character count to be within bounds. Nulls are allowed."""

    column: str
    shortest: int = 0
    longest: int | None = None

    def breach(self) -> Column:
        """Return the violation type, or null if the row is valid."""
        length = F.length(self.column)
        too_short = F.when(length < self.shortest, "too_short")
        return (
            too_short
            if self.longest is None
            else too_short.when(length > self.longest, "too_long")
        )


@dataclass(frozen=True)
class Range:
    """Require a numeric value to be within bounds. Nulls are allowed; NaN is not."""

    column: str
    lowest: float
    highest: float

    def breach(self) -> Column:
        """Return the violation type, or null if the row is valid."""
        value = F.col(self.column)
        return (
            F.when(F.isnan(value), "not_a_number")
            .when(value < self.lowest, "too_low")
            .when(value > self.highest, "too_high")
        )


Rule = Required | Length | Range


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true if the row violates any rule."""
    return F.coalesce(*(rule.breach() for rule in rules)).isNotNull()


def failing_columns(rules: Sequence[Rule]) -> Column:
    """Return a row's invalid column names as a sorted, comma-separated string; empty if there are none."""
    columns = sorted({rule.column for rule in rules})
    failing = [
        F.when(violates_any_rule([rule for rule in rules if rule.column == name]), name)
        for name in columns
    ]
    return F.concat_ws(",", *failing)


def find_rule_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    key: str | None = None,
    value_type: str = "string",
) -> DataFrame:
    """Check all rules in one scan and count violations (``filas``) by ``columna``, ``regla``, ``clave``, ``valor``.

    ``clave`` is the row's ``key`` column, and ``valor`` is the invalid value cast to ``value_type``.
    """
    rule_results = [
        F.struct(
            F.lit(rule.column).alias("columna"),
            rule.breach().alias("regla"),
            (F.col(key) if key else F.lit(None)).cast("string").alias("clave"),
            F.col(rule.column).cast(value_type).alias("valor"),
        )
        for rule in rules
    ]
    return (
        df.filter(violates_any_rule(rules))
        .select(F.inline(F.array(*rule_results)))
        .filter(F.col("regla").isNotNull())
        .groupBy("columna", "regla", "clave", "valor")
        .agg(F.count("*").alias("filas"))
    )


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts (``filas``). Keys containing a null are ignored."""
    grouped = df.filter(
        ~violates_any_rule([Required(column) for column in columns])
    ).groupBy(*columns)
    return grouped.agg(F.count("*").alias("filas")).filter(F.col("filas") > 1)


def find_orphan_keys(
    children: DataFrame, column: str, parents: DataFrame, key: str = "id"
) -> DataFrame:
    """Return non-null values (``valor``) of ``column`` that match no parent key, with row counts (``filas``).

    Aggregates before joining, so each value is joined once regardless of how many rows share it.
    """
    references = children.filter(F.col(column).isNotNull()).groupBy(
        F.col(column).alias("valor")
    )
    parent_keys = parents.select(F.col(key).alias("valor"))
    orphans = references.agg(F.count("*").alias("filas")).join(
        parent_keys, "valor", "left_anti"
    )
    return orphans.select(
        F.lit(column).alias("columna"), F.col("valor").cast("string"), "filas"
    )


def find_duplicate_reading_ids(readings: DataFrame) -> DataFrame:
    """Return duplicate reading ids as ``regla``, ``id`` and ``filas``.

    Reading ids are dense, so each task shuffles only one bitmap per id range. Individual ids are shuffled
    only for ranges whose bitmap cardinality is lower than their row count.
    """
    id_range = F.bitmap_bucket_number("id").alias("id_range")
    distinct_count = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("id")))
    duplicate_ranges = (
        readings.groupBy(id_range)
        .agg((distinct_count < F.count("id")).alias("short"))
        .filter("short")
    )
    candidate_ids = readings.select("id", id_range).join(
        duplicate_ranges, "id_range", "left_semi"
    )
    duplicates = find_duplicate_keys(
        readings.limit(0) if duplicate_ranges.isEmpty() else candidate_ids, ["id"]
    )
    return duplicates.select(F.lit(PRIMARY_KEY).alias("regla"), "*")


def find_key_violations(dimensions: Model, children: Model) -> DataFrame:
    """Find duplicate keys in ``dimensions`` and orphaned references to them in ``children``, in one shuffle.

    Each row emits the key values it defines or references. Values defined more than once, or never, are returned
    as ``tabla``, ``regla``, ``columna``, ``valor`` and the number of defining rows (``filas``). Keys containing
    a null are ignored.
    """
    entries = [
        _claims(df, _unique_key_entries(df, table)) for table, df in dimensions.items()
    ]
    for table, df in children.items():
        if parents := {
            column: parent
            for column, parent in foreign_keys(table).items()
            if parent in dimensions
        }:
            references = [
                _key_entry(parent, "id", [F.col(column)], held=False)
                for column, parent in parents.items()
            ]
            entries.append(
                _claims(
                    df if table in dimensions else df.select(*parents).distinct(),
                    references,
                )
            )
    key_counts = (
        union_by_name(entries)
        .groupBy("tabla", "columna", "valor")
        .agg(F.count_if("held").alias("filas"))
    )
    rule = (
        F.when(F.col("filas") == 0, FOREIGN_KEY)
        .when(F.col("columna") == "id", PRIMARY_KEY)
        .otherwise(UNIQUE)
    )
    return key_counts.filter(F.col("filas") != 1).select(
        "tabla", rule.alias("regla"), "columna", "valor", "filas"
    )


def _unique_key_entries(df: DataFrame, table: str) -> list[Column]:
    # Adding zero normalizes -0.0 to 0.0, so these equal values cast to the same string.
    values = {
        name: F.col(name) + 0.0 if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
    }
    keys = (["id"], UNIQUE_KEYS[table])
    return [
        _key_entry(table, ",".join(key), [values[name] for name in key], held=True)
        for key in keys
    ]


def _key_entry(table: str, key: str, values: Sequence[Column], held: bool) -> Column:
    serialized_key = F.concat(
        *[part for value in values for part in (F.lit(","), value.cast("string"))][1:]
    )
    fields = {
        "tabla": F.lit(table),
        "columna": F.lit(key),
        "valor": serialized_key,
        "held": F.lit(held),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _claims(df: DataFrame, entries: Sequence[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*entries))).filter(F.col("valor").isNotNull())


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `IntegrityError`, with a few examples, unless ``violations`` is empty."""
    examples = violations.orderBy(*violations.columns).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{message}, for example: {[example.asDict() for example in examples]}"
        )
