"""Monthly station statistics and outlier detection queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import outliers as fences
from sensorlake.operators.clipping import clip_outliers
from sensorlake.operators.coverage import flag_late_arrivals
from sensorlake.operators.outliers import PARENTS, OutlierConfig
from sensorlake.operators.prefilter import sparse_lookup
from sensorlake.operators.readings import filter_finite
from sensorlake.plans.snapshots import OutlierSnapshot
from sensorlake.queries import DEFAULT_YEAR
from sensorlake.queries.shared_sql import LOCATIONS_CTE, round_half_up_sql, judged
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.scratch import materialize
from sensorlake.sources.warehouse import Warehouse


def station_month_stats(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute the temperature mean, standard deviation, min, max and exact quartiles per station and month."""
    return fences.station_month_stats(Dataset(spark, data_dir)["observaciones"], year)


STATION_MONTH_STATS_SQL = f"WITH {judged()} SELECT * FROM judged_stats"


def _get_outlier_snapshot(
    data: Dataset, warehouse: Warehouse, config: OutlierConfig
) -> OutlierSnapshot:
    return OutlierSnapshot(
        warehouse, config, data.fingerprint("observaciones", *PARENTS)
    )


def _get_source_version(data_dir: str, warehouse: Warehouse) -> int:
    """Return the readings table version if the warehouse is located at ``data_dir``, otherwise 0."""
    return (
        warehouse.table("observaciones").version().number
        if warehouse.is_at(data_dir)
        else 0
    )


def outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    fence: float = OutlierConfig.fence,
    z_limit: float = OutlierConfig.z_limit,
) -> DataFrame:
    """Store each station-month's IQR and z-score outliers and return them by descending z-score."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    snapshot = _get_outlier_snapshot(
        data, warehouse, OutlierConfig(year, fence, z_limit)
    )
    outliers_df = snapshot.build(data, _get_source_version(data_dir, warehouse))
    return outliers_df.orderBy(F.desc_nulls_first("z_score"), "observacion_id")


OUTLIERS_SQL = f"""
WITH {judged()}
SELECT j.id AS observacion_id, estacion_id, e.nombre AS estacion_nombre, sensor_id, s.nombre AS sensor_nombre,
       fecha, valor, unidad_medida, verdict AS tipo_outlier, {round_half_up_sql("lower_fence", 3)} AS limite_inferior,
       {round_half_up_sql("promedio", 3)} AS promedio, {round_half_up_sql("upper_fence", 3)} AS limite_superior,
       q1 AS percentil_25, q3 AS percentil_75, desviacion_estandar, z_score
FROM judged j JOIN estaciones e ON e.id = estacion_id JOIN sensores s ON s.id = sensor_id
WHERE verdict IS NOT NULL
"""


def outlier_frequency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    fence: float = OutlierConfig.fence,
    z_limit: float = OutlierConfig.z_limit,
) -> DataFrame:
    """Count the rows of the outlier snapshot in ``out_dir`` by outlier type and exact value.

    The snapshot is built first if it is missing or was built from different source data or a different config.
    Raises ``ValueError`` rather than overwrite the snapshot of a model in ``out_dir`` with one from another source.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    config = OutlierConfig(year, fence, z_limit)
    if _get_source_version(data_dir, warehouse):
        return fences.outlier_frequency(
            OutlierSnapshot(warehouse, config).catch_up(data)
        )
    snapshot = _get_outlier_snapshot(data, warehouse, config)
    if not snapshot.is_stored():
        if OutlierSnapshot.following(warehouse):
            raise ValueError(
                f"{warehouse.folder} holds the snapshot of its own model, which is another input."
            )
        snapshot.build(data)
    return fences.outlier_frequency(snapshot.read())


OUTLIER_FREQUENCY_SQL = (
    f"SELECT tipo_outlier, valor, count(*) AS total FROM ({OUTLIERS_SQL}) GROUP BY ALL"
)


def refresh_outlier_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Build the snapshot without late-arriving readings, refresh it with them and return changed classifications."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    config = OutlierConfig(year)
    readings_df = filter_finite(data["observaciones"])
    parent_tables = {name: data[name] for name in PARENTS}
    late_df = materialize(
        flag_late_arrivals(
            readings_df.select("id", "estacion_id", "fecha", "valor")
        ).filter("tardia")
    )
    on_time_df = sparse_lookup(readings_df, late_df.select("id"), ["id"], "left_anti")
    OutlierSnapshot(warehouse, config).build(
        {**parent_tables, "observaciones": on_time_df}
    )
    full_tables = {
        **parent_tables,
        "observaciones": data.with_partitions("observaciones"),
    }
    return _get_outlier_snapshot(data, warehouse, config).refresh(full_tables, late_df)


REFRESH_OUTLIER_SNAPSHOT_SQL = f"""
WITH punctual AS (
    SELECT * FROM observaciones WHERE isfinite(valor)
    QUALIFY fecha::DATE = max(fecha::DATE) OVER (PARTITION BY estacion_id ORDER BY id)),
{judged("earlier", "punctual")}, {judged("later")}
SELECT id AS observacion_id, later.estacion_id, later.fecha, later.valor,
       earlier.verdict AS tipo_antes, later.verdict AS tipo_despues
FROM later LEFT JOIN earlier USING (id) WHERE tipo_antes IS DISTINCT FROM tipo_despues
"""


def outlier_episodes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Group each sensor's consecutive outliers into episodes to distinguish sustained events from isolated spikes."""
    return fences.outlier_episodes(
        Dataset(spark, data_dir)["observaciones"], OutlierConfig(year)
    )


OUTLIER_EPISODES_SQL = f"""
WITH {judged()},
marked AS (
    SELECT *, coalesce(side = lag(side) OVER w AND fecha <= lag(fecha) OVER w + INTERVAL 6 HOUR, false) AS continues
    FROM judged WHERE year(fecha) = 2024 WINDOW w AS (PARTITION BY estacion_id, sensor_id ORDER BY fecha, id)),
numbered AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY estacion_id, sensor_id ORDER BY fecha, id) AS run
    FROM marked)
SELECT first(id ORDER BY fecha, id) AS primera_id, estacion_id, sensor_id, side AS tipo_outlier,
       min(fecha) AS desde, max(fecha) AS hasta, count(*) AS lecturas,
       if(side = 'Outlier bajo', min(valor), max(valor)) AS valor_extremo
FROM numbered GROUP BY estacion_id, sensor_id, side, run HAVING lecturas >= 2
"""


def station_outlier_ranking(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, per_zone: int = 10
) -> DataFrame:
    """Return the stations with the highest outlier rate in each zone, to prioritize maintenance."""
    return fences.station_outlier_ranking(
        Dataset(spark, data_dir), OutlierConfig(year), per_zone
    )


STATION_OUTLIER_RANKING_SQL = f"""
WITH {judged()}, {LOCATIONS_CTE},
shares AS (
    SELECT estacion_id, count(*) AS lecturas, count(side) AS atipicas, atipicas / lecturas AS proporcion
    FROM judged WHERE year(fecha) = 2024 GROUP BY estacion_id HAVING atipicas > 0)
SELECT zona_id, zona_nombre,
       row_number() OVER (PARTITION BY zona_id ORDER BY proporcion DESC, estacion_id)::INT AS puesto,
       estacion_id, estacion_nombre, lecturas, atipicas, proporcion
FROM shares JOIN locations USING (estacion_id) QUALIFY puesto <= 10
"""


def iterative_outlier_clipping(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Apply iterative sigma clipping per station and month so that extreme outliers do not mask smaller ones."""
    return clip_outliers(Dataset(spark, data_dir)["observaciones"], OutlierConfig(year))


ITERATIVE_OUTLIER_CLIPPING_SQL = """
WITH RECURSIVE passes AS (
    SELECT estacion_id, month(fecha)::INT AS mes, 0 AS rondas, count(*) AS n, list(valor) AS kept
    FROM observaciones WHERE isfinite(valor) AND year(fecha) = 2024 GROUP BY estacion_id, mes
    UNION ALL
    SELECT estacion_id, mes, rondas + 1, n, survivors FROM (
        SELECT *, [v FOR v IN kept IF abs(v - mean) - 3 * deviation <= 1e-9] AS survivors
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes))
    WHERE len(kept) > 1 AND len(survivors) < len(kept))
SELECT estacion_id, mes, rondas, n - len(kept) AS descartadas, len(kept) AS conservadas, list_avg(kept) AS promedio,
       list_stddev_samp(kept) AS desviacion_estandar, list_min(kept) AS minimo, list_max(kept) AS maximo
FROM passes QUALIFY rondas = max(rondas) OVER (PARTITION BY estacion_id, mes)
"""
