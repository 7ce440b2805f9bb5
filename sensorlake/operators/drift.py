"""Reconcile the document time series against the relational readings to find missing and surplus documents.

The stores share no ids, so station documents and their readings are mapped to stations by exact coordinates. A reading
document matches a relational reading with the same station, timestamp and value. NaN matches NaN; nulls never match.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.grouping import mode_per_group, union_by_name
from sensorlake.operators.ordered import RunningAggregate, with_running_aggregates
from sensorlake.operators.prefilter import possible_matches, sparse_lookup
from sensorlake.operators.skew import lookup_join
from sensorlake.schemas import TIME_SERIES_SCHEMA
from sensorlake.session import is_broadcastable
from sensorlake.sources.scratch import spill_to_parquet

_POSITION_COLUMNS = ["latitud", "longitud"]
_MATCH_KEYS = ["codigo", "fecha", "valor"]


def map_documents_to_stations(
    stations: DataFrame, station_documents: DataFrame
) -> DataFrame:
    """Map station document ids (``estacion_id``) to the code (``codigo``) of the station at the same coordinates."""
    codes = stations.groupBy(*_POSITION_COLUMNS).agg(F.min("id").alias("codigo"))
    return station_documents.join(codes, _POSITION_COLUMNS).select(
        F.col("_id").alias("estacion_id"), "codigo"
    )


def _filter_by_station_codes(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Keep readings whose station is in ``codes``. If it is too large to broadcast, anti-join on the other codes."""
    if is_broadcastable(codes):
        return lookup_join(readings, codes, ["codigo"], "left_semi")
    excluded_codes = spill_to_parquet(
        readings.select("codigo").distinct().join(codes, "codigo", "left_anti")
    )
    return sparse_lookup(
        readings.dropna(subset="codigo"), excluded_codes, ["codigo"], "left_anti"
    )


@dataclass(frozen=True)
class Drift:
    """Result of reconciling the document and relational stores.

    ``owners`` is the output of `map_documents_to_stations`. ``ranked`` holds the mapped stations' documents and
    readings, ranked within each match key; its ``_id`` is set only for surplus documents.
    """

    owners: DataFrame
    ranked: DataFrame

    @classmethod
    def between(
        cls, documents: DataFrame, readings: DataFrame, owners: DataFrame
    ) -> "Drift":
        """Compare both stores in one shuffle, excluding stations that have no station document.

        Within each match key, readings sort first by id, followed by documents by ``_id``. Running counts give each
        row its rank and the other store's row count, and allow a group of any size to be split across tasks.
        """
        mapped_docs = lookup_join(documents, owners, ["estacion_id"]).select(
            *_MATCH_KEYS, "_id", "sensor_id"
        )
        relational = readings.withColumnsRenamed(
            {"estacion_id": "codigo", "sensor_id": "sensor_codigo"}
        )
        relational = _filter_by_station_codes(
            relational.filter("valor IS NOT NULL"), owners.select("codigo")
        )
        is_document = F.col("_id").isNotNull().cast("long")
        sensor_code = F.col("sensor_codigo")
        ranked = with_running_aggregates(
            union_by_name(
                [
                    mapped_docs,
                    relational.select(
                        *_MATCH_KEYS, "id", "sensor_codigo", "unidad_medida"
                    ),
                ]
            ),
            _MATCH_KEYS,
            ["_id", "id"],
            readings_so_far=RunningAggregate("sum", 1 - is_document),
            documents_so_far=RunningAggregate("sum", is_document),
            documents_to_come=RunningAggregate("sum", is_document, backwards=True),
            sensors_so_far=RunningAggregate(
                "sum", sensor_code.isNotNull().cast("long")
            ),
            first_sensor=RunningAggregate("min", sensor_code),
            last_sensor=RunningAggregate("max", sensor_code),
        )
        surplus_id = F.when(
            F.col("documents_so_far") > F.col("readings_so_far"), F.col("_id")
        )
        return cls(
            owners,
            spill_to_parquet(
                ranked.withColumns({"is_document": is_document == 1, "_id": surplus_id})
            ),
        )

    def surplus(self) -> DataFrame:
        """Return ``_id`` and ``fecha`` of documents in excess of the matching readings, choosing the highest ids."""
        return self.ranked.filter(
            F.col("documents_so_far") > F.col("readings_so_far")
        ).select("_id", "fecha")

    def missing(self) -> DataFrame:
        """Return readings in excess of the matching documents, choosing the highest ids, as documents without ``_id``.

        Each row has its ``observacion_id``, its station's smallest document id, and its sensor id from `sensor_ids`.
        """
        unmatched = self.ranked.filter(
            ~F.col("is_document")
            & (F.col("readings_so_far") > F.col("documents_to_come"))
        )
        stations = self.owners.groupBy("codigo").agg(
            F.min("estacion_id").alias("estacion_id")
        )
        unmatched = lookup_join(
            unmatched.drop("sensor_id"), stations, ["codigo"], derived_from=self.owners
        )
        unmatched = lookup_join(
            unmatched, spill_to_parquet(self.sensor_ids()), ["sensor_codigo"], "left"
        )
        return unmatched.select(
            F.col("id").alias("observacion_id"), *TIME_SERIES_SCHEMA.names[1:]
        )

    def sensor_ids(self) -> DataFrame:
        """Map each ``sensor_codigo`` to its most frequent non-null ``sensor_id`` across matching pairs.

        Ties resolve to the smallest id. To avoid materializing pairs, each side is counted and the counts are
        multiplied. This needs a join only where a document matches readings from multiple sensors. Other documents
        get their pair count from the running counts.
        """
        matched = self.ranked.filter(
            (F.col("readings_so_far") > 0) & (F.col("documents_to_come") > 0)
        )
        docs = matched.dropna(subset="sensor_id")
        row_count = F.count("*").cast("decimal(19, 0)")
        has_one_sensor = F.col("is_document") & F.col("first_sensor").eqNullSafe(
            F.col("last_sensor")
        )
        unambiguous = docs.filter(has_one_sensor & (F.col("sensors_so_far") > 0))
        ambiguous = docs.filter(~has_one_sensor)
        doc_counts = ambiguous.groupBy(*_MATCH_KEYS, "sensor_id").agg(
            row_count.alias("documents")
        )
        candidates = possible_matches(
            matched.dropna(subset="sensor_codigo"), ambiguous, _MATCH_KEYS
        )
        joined = doc_counts.join(
            candidates.groupBy(*_MATCH_KEYS, "sensor_codigo").agg(
                row_count.alias("readings")
            ),
            _MATCH_KEYS,
        )
        pairs = joined.select(
            "sensor_codigo",
            "sensor_id",
            (F.col("documents") * F.col("readings")).alias("pairs"),
        )
        pairs = pairs.union(
            unambiguous.select("first_sensor", "sensor_id", "sensors_so_far")
        )
        return mode_per_group(pairs, ["sensor_codigo"], ["sensor_id"], weight="pairs")
