"""Per-station time series queries: latest readings, period averages and resampling.

If a job has stored the time series, reads are pruned to the months and buckets that the query needs.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import series
from sensorlake.plans.newest import read_recent_for_station, read_latest_per_station
from sensorlake.queries.shared_sql import PLAUSIBLE_CTE, round_half_even_sql
from sensorlake.sources.dataset import Dataset

# Document id of the station with the most readings.
DEFAULT_STATION = "6790b3c14f1e7a92d31a2b01"


def _read_recent_readings(data: Dataset, station: str | None, count: int) -> DataFrame:
    """Read a superset of the latest ``count`` readings for one station, or for each station in ``estaciones_doc``."""
    store = data.stored_series()
    if store is None:
        return data["mediciones"]
    if station is not None:
        return read_recent_for_station(store, station, count)
    return read_latest_per_station(
        store, data["estaciones_doc"].withColumnRenamed("_id", "estacion_id"), count
    )


def latest_readings(
    spark: SparkSession, data_dir: str, station: str = DEFAULT_STATION, count: int = 5
) -> DataFrame:
    """Return the latest readings for one station from the time series."""
    return series.latest_readings(
        _read_recent_readings(Dataset(spark, data_dir), station, count), station, count
    )


LATEST_READINGS_SQL = f"""
SELECT fecha, valor, unidad_medida FROM mediciones WHERE estacion_id = '{DEFAULT_STATION}'
ORDER BY fecha DESC, _id DESC LIMIT 5
"""


def latest_readings_named(
    spark: SparkSession, data_dir: str, station: str | None = None, count: int = 5
) -> DataFrame:
    """Return the latest readings with the station name, for one station or all."""
    data = Dataset(spark, data_dir)
    return series.latest_readings_with_station_name(
        _read_recent_readings(data, station, count),
        data["estaciones_doc"],
        station,
        count,
    )


LATEST_READINGS_NAMED_SQL = """
SELECT estacion_id, row_number() OVER (PARTITION BY estacion_id ORDER BY fecha DESC, m._id DESC)::INT AS posicion,
       fecha, nombre AS nombre_estacion, valor, unidad_medida
FROM mediciones m JOIN estaciones_doc e ON e._id = estacion_id QUALIFY posicion <= 5
"""


def period_summary(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-09-01",
    end: str = "2024-10-01",
    station: str | None = None,
) -> DataFrame:
    """Compute the mean, min, max and count over ``[start, end)`` in UTC, for each station or just ``station``."""
    data = Dataset(spark, data_dir)
    if store := data.stored_series():
        return store.per_series(
            lambda df: series.period_summary(df, start, end), start, end, station
        )
    return series.period_summary(data["mediciones"], start, end, station)


PERIOD_SUMMARY_SQL = f"""
SELECT estacion_id, {round_half_even_sql("avg(valor) FILTER (isfinite(valor))")} AS temperatura_promedio,
       min(valor) FILTER (isfinite(valor)) AS temperatura_minima,
       max(valor) FILTER (isfinite(valor)) AS temperatura_maxima, count(*) AS total_mediciones
FROM mediciones WHERE estacion_id IS NOT NULL AND fecha >= '2024-09-01' AND fecha < '2024-10-01'
GROUP BY estacion_id
"""


def daily_average(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-09-01",
    end: str = "2024-09-08",
    station: str | None = None,
) -> DataFrame:
    """Compute the mean and count per UTC day over ``[start, end)``, for each station or just ``station``."""
    data = Dataset(spark, data_dir)
    if store := data.stored_series():
        daily_df = store.per_series(
            lambda df: series.daily_means(df, start, end), start, end, station
        )
        # A global sort samples its input. Shuffle the daily aggregates first so the store is not scanned twice.
        return daily_df.hint("rebalance").orderBy("estacion_id", "fecha")
    return series.daily_average(data["mediciones"], start, end, station)


DAILY_AVERAGE_SQL = f"""
SELECT estacion_id, fecha::DATE::VARCHAR AS fecha,
       {round_half_even_sql("avg(valor) FILTER (isfinite(valor))")} AS temperatura_promedio,
       count(*) AS total_mediciones
FROM mediciones m WHERE estacion_id IS NOT NULL AND m.fecha >= '2024-09-01' AND m.fecha < '2024-09-08'
GROUP BY 1, 2
"""


def hourly_series(
    spark: SparkSession, data_dir: str, max_missing_hours: int = 3
) -> DataFrame:
    """Resample each station's irregular readings to hourly intervals, interpolating short gaps."""
    return series.hourly_series(
        Dataset(spark, data_dir)["observaciones"], max_missing_hours
    )


HOURLY_SERIES_SQL = f"""
WITH {PLAUSIBLE_CTE},
hours AS (
    SELECT estacion_id, date_trunc('hour', fecha) AS hora, avg(valor) AS valor, count(*) AS lecturas
    FROM plausible GROUP BY ALL),
gaps AS (
    SELECT *, date_diff('hour', hora, lead(hora) OVER w) AS width, lead(valor) OVER w AS target
    FROM hours WINDOW w AS (PARTITION BY estacion_id ORDER BY hora))
SELECT *, false AS interpolado FROM hours
UNION ALL
SELECT estacion_id, hora + to_hours(range), (valor * (width - range) + target * range) / width, 0, true
FROM gaps, range(1, 4) WHERE range < width AND width <= 4
"""


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station's count, mean, min and max over a trailing 24-hour window for each reading."""
    return series.rolling_day_stats(Dataset(spark, data_dir)["observaciones"])


ROLLING_DAY_STATS_SQL = f"""
WITH {PLAUSIBLE_CTE}
SELECT id AS observacion_id, estacion_id, fecha, valor, count(*) OVER w AS lecturas,
       avg(valor) OVER w AS promedio, min(valor) OVER w AS minimo, max(valor) OVER w AS maximo
FROM plausible
WINDOW w AS (PARTITION BY estacion_id ORDER BY epoch_us(fecha) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""
