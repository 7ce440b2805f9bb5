"""Test that jobs limit shuffles and scans of the readings when no table is small enough to broadcast."""

import pytest

from sensorlake.operators import migration, outliers
from sensorlake.plans import merges, migrate, repair, snapshots
from tests import builders, generated

ROWS, STATIONS = 20_000, 20


@pytest.fixture
def network(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    readings_df = generated.generate_readings(spark, STATIONS, ROWS // STATIONS)
    return builders.model(spark) | {
        "observaciones": readings_df,
        "estaciones": generated.generate_stations(spark, STATIONS),
    }


def test_repaired_series_returns_source_ids_without_shuffle(
    network, warehouse, measure
):
    readings_df = network["observaciones"]
    warehouse.table("estaciones").replace(
        network["estaciones"].withColumnRenamed("id", "_id")
    )
    partial_df = readings_df.filter("id % 2 = 0").selectExpr(
        "format_string('%024x', id) AS _id", *readings_df.columns[1:]
    )
    columns = migrate.open_time_series(warehouse).replace(partial_df).columns
    repaired_df = repair.repair_time_series(network, warehouse)
    with measure() as metrics:
        source_ids = [
            row.observacion_id for row in repaired_df.select("observacion_id").collect()
        ]
    assert len(source_ids) == ROWS and set(source_ids) == {None, *range(1, ROWS, 2)}
    assert (
        metrics.rows_shuffled == 0 and warehouse.read("mediciones").columns == columns
    )


def test_outlier_snapshot_shuffles_only_candidate_readings(
    spark, network, warehouse, measure
):
    outlier_rows = [
        (builders.time_at(), 90, "S1"),
        (builders.time_at(1), -0.0, "S2"),
        (builders.time_at(365), 70, "S3"),
    ]
    readings_df = network["observaciones"].union(
        builders.readings(spark, [builders.reading(*row) for row in outlier_rows])
    )
    with measure() as metrics:
        snapshot = snapshots.OutlierSnapshot(warehouse, outliers.OutlierConfig(2024))
        outliers_df = snapshot.build(network | {"observaciones": readings_df})
    assert sorted(row.valor for row in outliers_df.collect()) == [0, 70, 90]
    assert metrics.rows_shuffled < ROWS / 4


def test_migration_scans_exported_readings_once(network, warehouse, measure):
    exported_tables = {
        name: migration.to_export_format(df) for name, df in network.items()
    }
    exported_tables["observaciones"] = warehouse.table("exported").replace(
        exported_tables["observaciones"]
    )
    with measure() as metrics:
        migrated_df = migrate.migrate_readings(
            exported_tables, warehouse, unique_codes=True
        )
    assert migrated_df.count() == ROWS and len(metrics.scans("exported/write=")) == 1


def test_known_station_rows_are_validated_without_shuffle(spark, network, measure):
    codes_df = network["observaciones"].selectExpr(
        "IF(id < 5, 'X', estacion_id) AS codigoestacion"
    )
    raw_df = codes_df.crossJoin(
        builders.make_raw_df(spark, builders.raw_row())
        .drop("codigoestacion")
        .hint("broadcast")
    )
    with measure() as metrics:
        reason_counts = dict(
            merges._screen_against_dimensions(raw_df, network)
            .groupBy("motivo")
            .count()
            .collect()
        )
    assert reason_counts == {None: ROWS - 5, "estacion_desconocida": 5}
    assert metrics.rows_shuffled < ROWS / 4
