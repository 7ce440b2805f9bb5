"""Expose the stored relational model as SQL tables and views to any session that knows its folder.

Once a model is published, its catalog entries stay in sync with every job that changes one of its tables. Readings
are partitioned by ``mes``, the first day of their month, so filtering on that column enables partition pruning.
"""

from pyspark.sql import SparkSession

from sensorlake.plans.snapshots import OUTLIERS
from sensorlake.schemas import RELATIONAL_SCHEMAS
from sensorlake.sources.warehouse import Warehouse

VIEWS = {
    "v_ubicacion_estacion": """
        SELECT e.id AS estacion_id, e.nombre AS estacion_nombre, m.id AS municipio_id, m.nombre AS municipio_nombre,
               z.id AS zona_id, z.nombre AS zona_nombre, d.id AS departamento_id, d.nombre AS departamento_nombre
        FROM {model}.estaciones e JOIN {model}.municipios m ON m.id = e.municipio_id
        JOIN {model}.zonas z ON z.id = m.zona_id JOIN {model}.departamentos d ON d.id = m.departamento_id""",
    "v_ubicacion_observacion": """
        SELECT o.id AS observacion_id, u.*
        FROM {model}.observaciones o JOIN {model}.v_ubicacion_estacion u ON u.estacion_id = o.estacion_id""",
}


def store_views(warehouse: Warehouse) -> None:
    """Publish a stored model's tables, its outlier snapshot and the `VIEWS` to the catalog."""
    warehouse.catalog().publish([*RELATIONAL_SCHEMAS, OUTLIERS], VIEWS)


def attach(spark: SparkSession, folder: str) -> None:
    """Register the model published in ``folder`` and set it as the session's current database."""
    spark.catalog.setCurrentDatabase(Warehouse(spark, folder).catalog().register())
