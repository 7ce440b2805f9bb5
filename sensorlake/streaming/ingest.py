"""Streaming ingestion of raw rows and reading documents, and outlier alerts on incoming readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import day_of, month_of
from sensorlake.operators import screening
from sensorlake.operators.arrivals import filter_new_records
from sensorlake.operators.grouping import first_per_group, union_by_name
from sensorlake.operators.outliers import (
    STATION_MONTH,
    classify_by_fences,
    with_month_number,
)
from sensorlake.operators.readings import READING_KEY
from sensorlake.operators.skew import lookup_join
from sensorlake.operators.validation import ACCEPTED, DUPLICATE_ID, validate
from sensorlake.plans.collections import ACCEPTED_TEXTS, ReadingCollection
from sensorlake.plans.ingest import QUARANTINE
from sensorlake.plans.migrate import REFUSED, prune_by_arrival_numbers
from sensorlake.schemas import INCOMING_DOCUMENT_SCHEMA, TIME_SERIES_SCHEMA
from sensorlake.session import run_concurrently
from sensorlake.sources.csv_files import CORRUPT_RECORD_COLUMN
from sensorlake.sources.tables import Table
from sensorlake.sources.timeseries import MONTH_COLUMN
from sensorlake.sources.warehouse import Warehouse
from sensorlake.streaming.job import StreamJob, cached


def _append_new_rows(
    table: Table, df: DataFrame, key_cols: Sequence[str], batch_id: int | None
) -> None:
    """Append the distinct rows whose key is not in the table yet, sorted so that later batches can skip data by day."""
    df = df.withColumn(MONTH_COLUMN, month_of(F.col("fecha")))
    new_df = filter_new_records(
        df, table.read_partitions(table.partitions_of(df), like=df), key_cols
    )
    table.append(
        table.gather(new_df).sortWithinPartitions(
            MONTH_COLUMN, day_of(F.col("fecha")), "estacion_id"
        ),
        batch_id,
    )


def _exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    return documents.join(excluded, "entrega_id", "left_anti")


class ExportIngestion(StreamJob):
    """Loads raw rows into a table of deduplicated readings. Invalid rows are quarantined in ``cuarentena``."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.table("lecturas", partition_by=MONTH_COLUMN))
        self.quarantine = warehouse.table(QUARANTINE)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch's readings and rejected rows, counting the occurrences of each in ``copias``."""
        screened = screening.screen(batch_df)
        if CORRUPT_RECORD_COLUMN in batch_df.columns:
            reason = F.when(
                F.col(CORRUPT_RECORD_COLUMN).isNotNull(), "ilegible"
            ).otherwise(F.col("motivo"))
            screened = screened.withColumn("motivo", reason)
        rejected = F.when(
            F.col("motivo").isNotNull(), F.struct(*batch_df.columns, "motivo")
        ).alias("rejected")
        readings = screening.to_readings_schema(screened, rejected)
        return readings.groupBy(*readings.columns).agg(F.count("*").alias("copias"))

    def store(self, prepared_df: DataFrame, batch_id: int | None) -> None:
        is_valid = F.col("rejected").isNull()
        self.quarantine.append(
            prepared_df.filter(~is_valid).select("rejected.*", "copias"), batch_id
        )
        _append_new_rows(
            self.table,
            prepared_df.filter(is_valid).drop("rejected", "copias"),
            READING_KEY,
            batch_id,
        )


class OutlierAlerts(StreamJob):
    """Emits one alert for each distinct raw reading outside its station's monthly outlier fences."""

    _KEY = ("estacion_id", "sensor_id", "fecha", "valor")
    _FENCES = ("limite_inferior", "limite_superior")

    def __init__(self, warehouse: Warehouse, fences: DataFrame):
        """Persist the fences on the first run, so that a restarted stream applies the same thresholds."""
        super().__init__(warehouse.table("alertas", partition_by=MONTH_COLUMN))
        warehouse.start_from({"limites": fences.select(*STATION_MONTH, *self._FENCES)})
        self._fences = warehouse.read("limites")

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        readings = screening.to_readings_schema(
            screening.with_parsed_timestamp(batch_df)
        ).dropna(subset=self._KEY)
        return (
            lookup_join(with_month_number(readings), self._fences, STATION_MONTH)
            .select(
                *self._KEY, classify_by_fences().alias("tipo_outlier"), *self._FENCES
            )
            .filter(F.col("tipo_outlier").isNotNull())
            .distinct()
        )

    def store(self, prepared_df: DataFrame, batch_id: int | None) -> None:
        _append_new_rows(self.table, prepared_df, self._KEY, batch_id)


class DocumentIngestion(StreamJob):
    """Validates incoming reading documents and upserts the valid ones, typed, into the time series ``mediciones``.

    Documents are deduplicated by ``_id``: a migrated reading takes precedence, then the valid document with
    the lowest arrival number. If that document arrives late, it replaces the one already stored. Rejected
    and superseded documents go to ``documentos_rechazados`` with their raw text, which is why the raw text
    of accepted documents is retained in ``textos_aceptados``.
    """

    _COLUMNS = ("_id", "entrega_id", *TIME_SERIES_SCHEMA.names[1:])

    def __init__(self, warehouse: Warehouse):
        self.readings = ReadingCollection(warehouse)
        super().__init__(self.readings.table)
        self.quarantine = warehouse.table(REFUSED)
        self.texts = warehouse.table(ACCEPTED_TEXTS)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return validate(batch_df, ["observaciones"])

    def store(self, prepared_df: DataFrame, batch_id: int | None) -> None:
        valid = prepared_df.filter(F.col("resultado") == ACCEPTED).select(
            *self._COLUMNS
        )
        existing = self.readings.holders(valid)
        candidates = union_by_name(
            [
                valid.withColumn("is_new", F.lit(True)),
                existing.withColumn("is_new", F.lit(False)),
            ]
        )
        with cached(
            first_per_group(
                candidates, ["_id"], F.asc_nulls_first("entrega_id"), "is_new"
            )
        ) as deduplicated:
            to_write, rejected = deduplicated.filter("is_new"), _exclude_documents(
                prepared_df, deduplicated
            )
            raw_texts = prepared_df.join(to_write, "entrega_id", "left_semi").select(
                *INCOMING_DOCUMENT_SCHEMA.names
            )
            superseded = _exclude_documents(
                existing.filter(F.col("entrega_id").isNotNull()), deduplicated
            )
            months = self.table.partitions_of(superseded)
            if months:
                retained = self.table.read_partitions(months).join(
                    superseded, "_id", "left_anti"
                )
                superseded_texts = prune_by_arrival_numbers(
                    self.texts, superseded
                ).join(superseded, "entrega_id", "left_semi")
                to_write, rejected = union_by_name([to_write, retained]), union_by_name(
                    [rejected, superseded_texts]
                )
            reason = F.coalesce(
                F.nullif("resultado", F.lit(ACCEPTED)), F.lit(DUPLICATE_ID)
            ).alias("resultado")
            run_concurrently(
                self.table.spark,
                lambda: self.quarantine.append(
                    rejected.select(*INCOMING_DOCUMENT_SCHEMA.names, reason, "campos"),
                    batch_id,
                ),
                lambda: self.texts.append(
                    raw_texts.sortWithinPartitions("entrega_id"), batch_id
                ),
            )
            self.table.rewrite(
                self.readings.arrange(to_write.select(*self._COLUMNS)), months, batch_id
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch and index its document IDs, so that the next batch only has to index its own."""
        super().apply(batch_df, batch_id)
        self.readings.ids.catch_up()
