"""Incremental aggregations of readings. Partial aggregates are mergeable, so arrival order doesn't matter."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numbers import finite_or_null, integer_divide, round_half_even
from sensorlake.functions.times import (
    day_of,
    from_hours,
    interval,
    month_of,
    to_hours,
    to_seconds,
)
from sensorlake.operators.locations import with_location
from sensorlake.operators.readings import (
    summary_merge_aggregates,
    plausible,
    summarise,
    summary_mean,
)
from sensorlake.schemas import Model
from sensorlake.sources.warehouse import Warehouse
from sensorlake.streaming.job import StreamJob


class SummaryJob(StreamJob):
    """Upserts each micro-batch's aggregates into the affected table partitions."""

    @abstractmethod
    def combine(self, summaries_df: DataFrame) -> DataFrame:
        """Merge partial aggregates that belong to the same group."""

    def touched(self, prepared_df: DataFrame) -> list[str]:
        """Return the partitions that a micro-batch may modify."""
        return self.table.partitions_of(prepared_df)

    def store(self, prepared_df: DataFrame, batch_id: int | None) -> None:
        partitions = self.touched(prepared_df)
        merged_df = self.combine(
            prepared_df.unionByName(
                self.table.read_partitions(partitions, like=prepared_df)
            )
        )
        self.table.rewrite(self.table.gather(merged_df), partitions, batch_id)


class DailyAverages(SummaryJob):
    """Maintains mean, min, max and count per station and UTC day. Null and non-finite values affect only the count."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.table("promedios_diarios", partition_by="mes"))

    def prepare(self, batch: DataFrame) -> DataFrame:
        value = finite_or_null(F.col("valor"))
        partials_df = batch.filter(F.col("estacion_id").isNotNull()).select(
            "estacion_id",
            day_of(F.col("fecha")).alias("dia"),
            value.isNotNull().cast("long").alias("lecturas"),
            *(value.alias(name) for name in ("suma", "minimo", "maximo")),
            F.lit(1).alias("total_mediciones"),
        )
        return self.combine(partials_df)

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        by_station_day = summaries_df.groupBy("estacion_id", "dia")
        totals_df = by_station_day.agg(
            *summary_merge_aggregates(),
            F.sum("total_mediciones").alias("total_mediciones"),
        )
        return totals_df.withColumn("mes", month_of(F.col("dia")))

    def read(self) -> DataFrame:
        return self.table.read().select(
            "estacion_id",
            "dia",
            round_half_even(summary_mean(), 2).alias("temperatura_promedio"),
            F.col("minimo").alias("temperatura_minima"),
            F.col("maximo").alias("temperatura_maxima"),
            "total_mediciones",
        )


class LatestReadings(SummaryJob):
    """Maintains the latest reading and the total reading count per station and sensor."""

    _READING = ("_id", "fecha", "valor", "unidad_medida")
    # Number of hash partitions for station IDs. Existing tables depend on this value.
    _BUCKETS = 8

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.table("condiciones_actuales", partition_by="cubeta"))

    def prepare(self, batch: DataFrame) -> DataFrame:
        valid_df = batch.dropna(subset=["estacion_id", "sensor_id"])
        return self.combine(valid_df.withColumn("total_mediciones", F.lit(1)))

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        latest_reading = F.max_by(F.struct(*self._READING), F.struct("fecha", "_id"))
        return summaries_df.groupBy("estacion_id", "sensor_id").agg(
            *(latest_reading[name].alias(name) for name in self._READING),
            F.sum("total_mediciones").alias("total_mediciones"),
            F.pmod(F.hash("estacion_id"), F.lit(self._BUCKETS)).alias("cubeta"),
        )


class ReportingSessions(SummaryJob):
    """Sessionizes each station's readings, starting a new session after a gap longer than ``max_gap``.

    Each micro-batch is pre-aggregated to one span per station and time bucket of width ``max_gap``, as a bucket
    cannot contain a session break. Spans are then merged with stored sessions, so a late reading can merge two sessions.
    """

    def __init__(self, warehouse: Warehouse, max_gap: timedelta = timedelta(hours=24)):
        super().__init__(warehouse.table("sesiones", partition_by="mes"))
        self._max_gap = max_gap

    @staticmethod
    def _spans(df: DataFrame, group_key: Column) -> DataFrame:
        spans_df = df.groupBy("estacion_id", group_key.alias("part")).agg(
            F.min("desde").alias("desde"),
            F.max("hasta").alias("hasta"),
            F.sum("total_mediciones").alias("total_mediciones"),
            month_of(F.max("hasta")).alias("mes"),
        )
        return spans_df.drop("part")

    def touched(self, prepared_df: DataFrame) -> list[str]:
        """Return the session end-month partitions, pruning those too old to merge with the micro-batch."""
        earliest_month = prepared_df.agg(
            month_of(F.min("desde") - interval(self._max_gap)).cast("string")
        ).first()[0]
        return [
            month
            for month in self.table.partitions()
            if earliest_month and month >= earliest_month
        ]

    def prepare(self, batch: DataFrame) -> DataFrame:
        event_time = F.col("fecha")
        readings_df = batch.filter(F.col("estacion_id").isNotNull())
        readings_df = readings_df.withColumns(
            {"desde": event_time, "hasta": event_time, "total_mediciones": F.lit(1)}
        )
        return self._spans(
            readings_df,
            integer_divide(to_seconds(event_time), int(self._max_gap.total_seconds())),
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        station_window = Window.partitionBy("estacion_id").orderBy("desde")
        prev_max_end = F.max("hasta").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = summaries_df.withColumn(
            "silence", F.col("desde") - prev_max_end > interval(self._max_gap)
        )
        return self._spans(
            flagged_df.withColumn(
                "session", F.count_if("silence").over(station_window)
            ),
            F.col("session"),
        )


class ZoneMovingMeans(SummaryJob):
    """Maintains a centered three-hour moving average per zone and clock hour."""

    def __init__(self, warehouse: Warehouse, places: Model):
        super().__init__(warehouse.table("promedios_moviles", partition_by="mes"))
        self._places = places

    def prepare(self, batch: DataFrame) -> DataFrame:
        hour = F.col("hour")
        zone_hourly_df = (
            with_location(
                summarise(plausible(batch), hour=to_hours(F.col("fecha"))),
                self._places,
                "zona",
            )
            .groupBy("zona_id", "zona_nombre", hour)
            .agg(*summary_merge_aggregates())
        )
        exploded_df = zone_hourly_df.withColumn(
            "hour", F.explode(F.sequence(hour - 1, hour + 1))
        )
        hour_start = from_hours(hour)
        return exploded_df.select(
            "zona_id",
            "zona_nombre",
            hour_start.alias("hora"),
            month_of(hour_start).alias("mes"),
            "lecturas",
            "suma",
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        by_zone_hour = summaries_df.groupBy("zona_id", "zona_nombre", "hora", "mes")
        return by_zone_hour.agg(
            F.sum("lecturas").alias("lecturas"), F.sum("suma").alias("suma")
        )

    def read(self) -> DataFrame:
        mean = summary_mean().alias("promedio")
        return self.table.read().select(
            "zona_id", "zona_nombre", "hora", "lecturas", mean
        )
