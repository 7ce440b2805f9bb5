"""K-means clustering of stations into climate types by mean temperature and daily temperature range."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sensorlake.functions.numbers import integer_divide
from sensorlake.operators.ordered import assign_sequential_ids
from sensorlake.operators.readings import station_days
from sensorlake.sources.scratch import checkpoint

_FEATURES = ("promedio", "amplitud")
_MIN_READINGS_PER_DAY = 3

# Round the centres so that floating-point summation order cannot change a station's cluster.
_CENTRE_PLACES = 11
_SAME_POINT_TOLERANCE = 1e-18

Centres = dict[int, tuple[float, float]]


def station_climates(readings: DataFrame) -> DataFrame:
    """Return each station's average daily mean (``promedio``) and average daily range (``amplitud``)."""
    return (
        station_days(readings)
        .filter(F.col("lecturas") >= _MIN_READINGS_PER_DAY)
        .groupBy("estacion_id")
        .agg(
            F.avg("promedio").alias("promedio"),
            F.avg(F.col("maximo") - F.col("minimo")).alias("amplitud"),
        )
    )


def cluster_climates(
    climates: DataFrame, num_clusters: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Add each station's cluster (``grupo``) and cluster centre using Lloyd's algorithm.

    It starts from equal-sized clusters ordered by mean temperature and can only improve on them. Unlike
    MLlib's random initialization, this is independent of partitioning. Each iteration is one aggregation.
    The algorithm converges when at most a ``tolerance`` fraction of the stations have a nearer centre.
    """
    points = checkpoint(
        assign_sequential_ids(climates, ["promedio", "estacion_id"], first=0)
    )
    num_points = points.count()
    assignment = integer_divide(F.col("id") * num_clusters, max(num_points, 1)).cast(
        "int"
    )
    centres = _centres(
        points.groupBy(assignment.alias("group")).agg(*_feature_means()).collect()
    )
    while centres:
        used_centres, cluster_stats = _assign_clusters(points, centres, assignment)
        if (
            used_centres == centres
            and sum(row.moved for row in cluster_stats) <= tolerance * num_points
        ):
            break
        assignment = _nearest_centre(used_centres)["group"]
        centres = _centres(cluster_stats)
    centre = F.filter(
        _centres_to_array(centres),
        lambda candidate: candidate["group"] == F.col("grupo"),
    )[0]
    centre_columns = {f"centro_{feature}": centre[feature] for feature in _FEATURES}
    return points.withColumn("grupo", assignment).withColumns(centre_columns).drop("id")


def _feature_means() -> list[Column]:
    return [
        F.round(F.avg(feature), _CENTRE_PLACES).alias(feature) for feature in _FEATURES
    ]


def _centres(cluster_stats: list[Row]) -> Centres:
    return {row.group: (row.promedio, row.amplitud) for row in cluster_stats}


def _assign_clusters(
    points: DataFrame, centres: Centres, assignment: Column
) -> tuple[Centres, list[Row]]:
    """Assign each point to its nearest centre. Return the centres used and per-cluster statistics.

    The centre of an empty cluster is first reseeded at the point farthest from its nearest centre.
    """
    while True:
        cluster_stats = (
            points.withColumns(
                {"nearest": _nearest_centre(centres), "assigned": assignment}
            )
            .groupBy("nearest.group")
            .agg(
                *_feature_means(),
                F.count_if(F.col("nearest.group") != F.col("assigned")).alias("moved"),
                F.max(F.struct("nearest.squared_distance", *_FEATURES)).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        empty_clusters = centres.keys() - {row.group for row in cluster_stats}
        squared_distance, *farthest = max(row.farthest for row in cluster_stats)
        if not empty_clusters or squared_distance <= _SAME_POINT_TOLERANCE:
            return centres, cluster_stats
        centres = {**centres, min(empty_clusters): tuple(farthest)}


def _centres_to_array(centres: Centres) -> Column:
    entries = [
        F.struct(F.lit(cluster_id), *map(F.lit, centre))
        for cluster_id, centre in centres.items()
    ]
    return F.array(*entries).cast(
        "array<struct<group: int, promedio: double, amplitud: double>>"
    )


def _nearest_centre(centres: Centres) -> Column:
    def compute_distance(centre: Column) -> Column:
        squared_distance = sum(
            (F.col(feature) - centre[feature]) ** 2 for feature in _FEATURES
        )
        return F.struct(
            squared_distance.alias("squared_distance"), centre["group"].alias("group")
        )

    return F.array_min(F.transform(_centres_to_array(centres), compute_distance))
