"""Data quality audits: raw export profiling, load reconciliation, and reconciliation between the two stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from sensorlake.functions.numbers import finite_or_null
from sensorlake.functions.times import month_of
from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.screening import REJECTION_REASONS, screen
from sensorlake.operators.skew import repartition_for_aggregation, lookup_join
from sensorlake.schemas import Model

# Raw rows are duplicates if their unparsed values match in all of these columns.
DEDUP_KEY = (
    "codigoestacion",
    "codigosensor",
    "valorobservado",
    "nombreestacion",
    "municipio",
    "zonahidrografica",
    "unidadmedida",
    "fechaobservacion",
)


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return the duplicate groups among rows with a non-null value, most frequent first."""
    return (
        repartition_for_aggregation(
            raw.filter(F.col("valorobservado").isNotNull()), DEDUP_KEY
        )
        .groupBy(*DEDUP_KEY)
        .agg(F.count("*").alias("total"))
        .filter(F.col("total") > 1)
        .orderBy(F.desc("total"), *DEDUP_KEY)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, and its min and max string length or finite value.

    Each column is scanned separately, which in a columnar format costs no more than one full scan.
    """

    def unpivot_column(field: StructField) -> DataFrame:
        value = F.col(field.name)
        is_text = field.dataType == StringType()
        return df.select(
            F.lit(field.name).alias("columna"),
            (value if is_text else F.lit(None)).cast("string").alias("text"),
            (F.lit(None) if is_text else value).cast("double").alias("number"),
            F.lit(1).alias("rows"),
        )

    # A zero-count placeholder per column keeps every column in the profile even if the table is empty.
    one_row = df.sparkSession.range(1, numPartitions=1)
    placeholders = one_row.select(
        F.explode(F.lit(df.columns)).alias("columna"), F.lit(0).alias("rows")
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    return (
        union_by_name([*map(unpivot_column, df.schema), placeholders])
        .groupBy("columna", "text", "number")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("columna")
        .agg(
            F.sum("rows").alias("filas"),
            F.sum(F.when(is_null, F.col("rows")).otherwise(0)).alias("nulos"),
            F.count_if(~is_null).alias("distintos"),
            F.min(F.length("text")).alias("largo_minimo"),
            F.max(F.length("text")).alias("largo_maximo"),
            F.min(finite_or_null(F.col("number"))).alias("minimo"),
            F.max(finite_or_null(F.col("number"))).alias("maximo"),
        )
    )


def load_reconciliation(raw: DataFrame) -> DataFrame:
    """Count rows per station code by load outcome: rejected (by reason), dropped as a duplicate, or loaded."""
    is_valid = F.col("motivo").isNull()

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        screen(raw)
        .groupBy(
            "codigoestacion",
            "codigosensor",
            "valorobservado",
            "unidadmedida",
            "fecha",
            "motivo",
        )
        .count()
        .groupBy("codigoestacion")
        .agg(
            F.sum("count").alias("filas"),
            *(
                count_where(F.col("motivo") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            (count_where(is_valid) - F.count_if(is_valid)).alias("duplicadas"),
            F.count_if(is_valid).alias("cargadas"),
        )
    )


def reconcile_stores(tables: Model) -> DataFrame:
    """Count the readings present in both stores and in only one, per station and month.

    The stores share no ids. Stations are matched by coordinates, and readings by timestamp and value.
    """
    coordinates = ["latitud", "longitud"]
    station_codes = tables["estaciones_doc"].join(
        tables["estaciones"].select("id", *coordinates), coordinates
    )
    documents = lookup_join(
        tables["mediciones"].select("estacion_id", "fecha", "valor"),
        station_codes.select(F.col("_id").alias("estacion_id"), "id"),
        ["estacion_id"],
        "left",
        derived_from=tables["estaciones_doc"],
    ).select(
        F.col("id").alias("estacion_id"),
        "fecha",
        "valor",
        F.lit(False).alias("relational"),
    )
    relational = tables["observaciones"].select(
        "estacion_id", "fecha", "valor", F.lit(True).alias("relational")
    )
    matched_count = F.when(
        F.col("valor").isNotNull(), F.least("en_relacional", "en_documentos")
    ).otherwise(0)
    return (
        relational.unionByName(documents)
        .groupBy("estacion_id", "fecha", "valor")
        .agg(
            F.count_if("relational").alias("en_relacional"),
            F.count_if(~F.col("relational")).alias("en_documentos"),
        )
        .groupBy("estacion_id", month_of(F.col("fecha")).alias("mes"))
        .agg(
            F.sum("en_relacional").alias("en_relacional"),
            F.sum("en_documentos").alias("en_documentos"),
            F.sum(matched_count).alias("comunes"),
        )
        .withColumn("solo_relacional", F.col("en_relacional") - F.col("comunes"))
        .withColumn("solo_documentos", F.col("en_documentos") - F.col("comunes"))
        .withColumn(
            "iguales", (F.col("solo_relacional") == 0) & (F.col("solo_documentos") == 0)
        )
    )
