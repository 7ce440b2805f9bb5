"""Load the daily series of nearby stations into one matrix within a task, to compare them without a join."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.functions.geo import EARTH_RADIUS_KM
from sensorlake.operators.neighbours import TILE_KEY
from sensorlake.session import add_package_to_worker_path, get_shuffle_partitions


class SeriesTile:
    """A tile's daily series. ``values`` is a ``stations`` by ``days`` matrix, with NaN for missing values."""

    def __init__(self, table: pa.Table):
        series = table["series"].combine_chunks()
        days, values = (
            column.to_numpy(zero_copy_only=False)
            for column in series.flatten().flatten()
        )
        self.days, day_indices = np.unique(days, return_inverse=True)
        self.values = np.full((len(table), len(self.days)), np.nan)
        self.values[series.value_parent_indices(), day_indices] = values
        self.stations = table["estacion_id"].to_numpy()
        self._points = np.column_stack(table["point"].combine_chunks().flatten())
        self._seeks = table["seeks"].to_numpy()

    def neighbourhoods(
        self, radius_km: float
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query station's index, its neighbours' indices within the radius, and their great-circle distances."""
        candidate_indices = np.flatnonzero(~self._seeks)
        candidate_points = self._points[candidate_indices]
        candidate_ids = self.stations[candidate_indices]
        for query_idx in np.flatnonzero(self._seeks):
            chords, antipodal_chords = (
                np.linalg.norm(
                    candidate_points + sign * self._points[query_idx], axis=1
                )
                for sign in (-1, 1)
            )
            distances = 2 * EARTH_RADIUS_KM * np.arctan2(chords, antipodal_chords)
            is_neighbour = (distances <= radius_km) & (
                candidate_ids != self.stations[query_idx]
            )
            yield query_idx, candidate_indices[is_neighbour], distances[is_neighbour]


def compare_in_tiles(
    tiles: DataFrame, compare: Callable[[SeriesTile], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile and ``period``. It must yield dicts of column arrays; NaN becomes null."""
    spark = tiles.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    add_package_to_worker_path(spark)

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compare(SeriesTile(pa.Table.from_batches(batches))):
            yield pa.record_batch(
                [
                    pa.array(columns[f.name], f.type, from_pandas=True)
                    for f in arrow_schema
                ],
                arrow_schema,
            )

    # Tiles are small but compute-heavy, so repartition explicitly to stop AQE from coalescing them by size.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(spark), *TILE_KEY, "period"
    )
    return repartitioned.groupBy(*TILE_KEY, "period").applyInArrow(process_tile, schema)
