"""Export and storage queries. Each query that writes data reads it back and returns the result."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.grouping import union_by_name
from sensorlake.operators.outliers import station_month_stats
from sensorlake.operators.readings import station_days
from sensorlake.plans import exports
from sensorlake.plans.migrate import open_time_series
from sensorlake.queries import DEFAULT_YEAR
from sensorlake.queries.shared_sql import STATION_DAYS_CTE, judged
from sensorlake.schemas import (
    COLUMN_COMMENTS,
    RELATIONAL_SCHEMAS,
    TABLE_COMMENTS,
    Model,
)
from sensorlake.sources import catalog
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.warehouse import Warehouse


def _union_tables(tables: Model, label_column: str, key_column: str) -> DataFrame:
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*").withColumn(
            key_column, F.col(key_column).cast("string")
        )
        for name, df in tables.items()
    )


def export_model_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the six model tables as semicolon-separated files."""
    path = Warehouse(spark, out_dir).path("csv")
    exports.export_csv(spark, Dataset(spark, data_dir), path)
    return _union_tables(exports.read_csv_export(spark, path), "tabla", "id")


EXPORT_MODEL_CSV_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS tabla, * REPLACE (id::VARCHAR AS id) FROM {table}"
    for table in RELATIONAL_SCHEMAS
)


def export_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the six model tables as JSON documents, with key columns renamed to ``codigo`` and ``*_codigo``."""
    path = Warehouse(spark, out_dir).path("json")
    exports.export_json(spark, Dataset(spark, data_dir), path)
    return _union_tables(exports.read_json_export(spark, path), "coleccion", "codigo")


EXPORT_DOCUMENTS_SQL = f"""
SELECT tabla AS coleccion, id AS codigo, nombre, departamento_id AS departamento_codigo, zona_id AS zona_codigo,
       municipio_id AS municipio_codigo, latitud, longitud, estacion_id AS estacion_codigo,
       sensor_id AS sensor_codigo, valor, unidad_medida, strftime(fecha, '%Y-%m-%dT%H:%M:%S.%gZ') AS fecha
FROM ({EXPORT_MODEL_CSV_SQL})
"""


def write_timeseries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the time-series store with all reading documents.

    Rows are bucketed by station. ``buckets`` sets the bucket count, which by default scales with the input size.
    """
    return open_time_series(Warehouse(spark, out_dir)).replace(
        Dataset(spark, data_dir)["mediciones"], buckets
    )


WRITE_TIMESERIES_SQL = (
    "SELECT *, date_trunc('month', fecha)::DATE AS mes FROM mediciones"
)


def read_timeseries(
    spark: SparkSession,
    store_dir: str,
    start: str,
    end: str,
    station: str | None = None,
) -> DataFrame:
    """Read a time range from the time-series store in ``store_dir``, optionally filtered to one station."""
    return open_time_series(Warehouse(spark, store_dir)).read_period(
        start, end, station
    )


def write_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each station's daily mean as a CSV report with a header and ISO dates."""
    daily_df = station_days(Dataset(spark, data_dir)["observaciones"]).select(
        "estacion_id", "dia", "promedio"
    )
    return exports.save_report(
        daily_df, Warehouse(spark, out_dir).path("promedios_diarios_csv")
    ).fillna("")


WRITE_CSV_SQL = f"WITH {STATION_DAYS_CTE} SELECT * FROM station_days"


def store_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Append the readings to a catalog table with table and column comments. Without ``name``, create a new table."""
    name = name or f"observaciones_{uuid4().hex[:12]}"
    readings_df = Dataset(spark, data_dir)["observaciones"]
    path = Warehouse(spark, out_dir).path(f"catalogo/{name}")
    return catalog.store_table(
        readings_df, name, TABLE_COMMENTS["observaciones"], COLUMN_COMMENTS, path
    )


STORE_TABLE_SQL = "SELECT * FROM observaciones"


def materialize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Materialize the expensive monthly statistics as the ``station_month_stats`` snapshot for later SQL queries."""
    stats_df = station_month_stats(Dataset(spark, data_dir)["observaciones"], year)
    return Warehouse(spark, out_dir).snapshot("station_month_stats", stats_df)


MATERIALIZE_SQL = f"WITH {judged()} SELECT * FROM judged_stats"
