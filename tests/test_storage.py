"""Tests for table storage, exports and file ingestion."""

import json
import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import exports, ingest
from sensorlake.schemas import RAW_EXPORT_SCHEMA, RELATIONAL_SCHEMAS
from sensorlake.sources import catalog, csv_files, scratch
from sensorlake.sources.dataset import Dataset
from sensorlake.sources.exports import VersionedExport
from sensorlake.sources.timeseries import TimeSeriesStore
from tests.builders import (
    PLACES,
    time_at,
    hourly_readings,
    make_measurements_df,
    model,
    make_raw_df,
    raw_row,
    reading,
    table,
)
from tests.comparison import assert_rows, collect_rows

HEADER = ",".join(RAW_EXPORT_SCHEMA.names)


def inject_failure(df):
    return df.withColumn(
        "valor", F.raise_error(F.lit("stopped on purpose")).cast("double")
    )


def test_table_append_rewrite_and_replace(spark, warehouse):
    numbers_table = warehouse.table("numbers", partition_by="part")
    numbers_df = spark.range(4).withColumn("part", F.col("id") % 2)
    assert not numbers_table.exists()
    numbers_table.append(numbers_df, batch=0)
    unchanged_files = [
        path for path in numbers_table.read().inputFiles() if "part=0" in path
    ]
    numbers_table.rewrite(numbers_table.read().filter("id = 3"), ["1"], batch=1)

    reopened_table = warehouse.table("numbers")
    assert_rows(reopened_table.read(), [(0, 0), (2, 0), (3, 1)])
    assert set(unchanged_files) < set(reopened_table.read().inputFiles())
    assert reopened_table.has_batch(1) and not reopened_table.has_batch(2)

    assert numbers_table.replace(numbers_df.limit(0)).dtypes == numbers_df.dtypes
    assert numbers_table.read().isEmpty()
    assert numbers_table.read(numbers_table.version(1)).count() == 4
    assert len(numbers_table.superseded_folders()) == 3


def test_appends_are_versioned_and_compacted(spark, warehouse):
    for batch_id in range(1, 7):
        warehouse.table("numbers").append(
            spark.range(1, numPartitions=1), batch=batch_id
        )
        assert warehouse.table("numbers").version().number == batch_id
    numbers_table = warehouse.table("numbers")
    numbers_table.compact()
    numbers_table.append(spark.range(1), batch=6)
    assert (numbers_table.read().count(), len(numbers_table.read().inputFiles())) == (
        6,
        1,
    )
    assert numbers_table.has_batch(6)


def test_compaction_preserves_partitions(spark, warehouse):
    warehouse.table("numbers", partition_by="part").append(
        spark.range(4).withColumn("part", F.col("id") % 2)
    )
    warehouse.table("numbers").compact()
    assert warehouse.table("numbers").partitions() == ["0", "1"]


def test_append_rejects_schema_or_partitioning_mismatch(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.table("numbers").append(
            spark.range(1).select(F.col("id").cast("string"))
        )
    with pytest.raises(ValueError, match="partitioned by"):
        warehouse.table("numbers", partition_by="id").append(spark.range(1))


def test_draft_is_invisible_and_cannot_overwrite_newer_version(spark, warehouse):
    first_writer = warehouse.table("numbers")
    second_writer = warehouse.table("numbers")
    draft = first_writer.draft(spark.range(1))
    with pytest.raises(FileNotFoundError):
        second_writer.read()
    second_writer.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        first_writer.publish(draft)
    assert first_writer.read().count() == 2


def test_failed_write_leaves_time_series_readable(spark, tmp_path):
    store = TimeSeriesStore(spark, str(tmp_path / "series"))
    store.replace(make_measurements_df(spark, hourly_readings([1, 2, 3])))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.table.replace(inject_failure(store.read()))
    assert store.read().count() == 3
    replaced_df = store.replace(make_measurements_df(spark, [reading(time_at(40), 9)]))
    assert_rows(replaced_df.select("valor", "mes"), [(9, date(2024, 4, 1))])


def test_read_period_filters_station_and_prunes_partitions(spark, tmp_path):
    store = TimeSeriesStore(spark, str(tmp_path / "series"))
    rows = [
        reading(time_at(day), day, station)
        for day in (-1, 0, 30, 31)
        for station in ("A", "B", None)
    ]
    store.replace(make_measurements_df(spark, rows))
    for path in tmp_path.rglob("*.parquet"):
        if "mes=2024-03-01" not in str(path):
            path.write_bytes(b"deliberately damaged, so that reading it would fail")
    assert_rows(
        store.read_period("2024-03-01", "2024-04-01", "A").select("valor"),
        [(0,), (30,)],
    )
    assert (
        len(store.table.read_partitions(["2024-03-01"], like=store.read()).collect())
        == 6
    )


def test_snapshot_is_replaced_and_queryable_with_sql(spark, warehouse):
    warehouse.snapshot("few_numbers", spark.range(5))
    warehouse.snapshot("few_numbers", spark.range(2))
    assert (
        spark.sql("SELECT count(*) FROM few_numbers").first()[0]
        == warehouse.read("few_numbers").count()
        == 2
    )


def test_catalog_table_stores_comments_and_appends_rows(spark, tmp_path):
    zones_df = table(spark, "zonas", PLACES["zonas"])
    for _ in range(2):
        stored_df = catalog.store_table(
            zones_df,
            "documented_zones",
            "The zones' names",
            {"id": "Key"},
            str(tmp_path / "z"),
        )
    assert stored_df.count() == 4
    assert spark.catalog.getTable("documented_zones").description == "The zones' names"
    assert [
        column.description for column in spark.catalog.listColumns("documented_zones")
    ] == ["Key", None]


def test_staging_preserves_text_and_loads_each_file_once(spark, warehouse, tmp_path):
    edge_cases = [
        raw_row(
            codigoestacion="0042",
            nombreestacion=' RÍO, "alto"\r\n\\ ',
            valorobservado=math.nan,
        ),
        raw_row(fechaobservacion="sin dato", latitud=-math.inf, longitud=0.1 + 0.2),
        (None,) * 12,
    ]
    inbox = tmp_path / "inbox"
    csv_files.write_csv(
        make_raw_df(spark, *edge_cases, edge_cases[0], raw_row(municipio="")),
        str(inbox),
    )
    expected = [*edge_cases, edge_cases[0], raw_row(municipio=None)]
    for _ in range(2):
        assert_rows(ingest.load_staging(str(inbox), warehouse), expected)
    (inbox / "later.csv").write_text(
        f"{HEADER}\r\n{','.join(map(str, raw_row()))}\r\n", encoding="utf-8"
    )
    assert_rows(ingest.load_staging(str(inbox), warehouse), [*expected, raw_row()])


@pytest.mark.parametrize("single_line", [False, True])
def test_staging_quarantines_corrupt_records(warehouse, tmp_path, single_line):
    valid_line = ",".join(map(str, raw_row()))
    # Deliberately malformed records: a missing field, an extra field and a non-numeric value.
    malformed_lines = [
        valid_line.rpartition(",")[0],
        f"{valid_line},x",
        valid_line.replace("20.0", "veinte"),
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "export.csv").write_text(
        "\n".join([HEADER, valid_line, *malformed_lines]), encoding="utf-8"
    )
    assert_rows(
        ingest.load_staging(str(tmp_path / "inbox"), warehouse, single_line),
        [raw_row()],
    )
    assert_rows(
        Dataset(warehouse.spark, warehouse.folder)["datos_provisionales"], [raw_row()]
    )
    corrupt_records = collect_rows(ingest.read_corrupt_records(warehouse))
    assert sorted(
        (Path(file).name, record.strip()) for file, record in corrupt_records
    ) == sorted(("export.csv", record) for record in malformed_lines)


def test_unclosed_quote_quarantines_only_affected_line(warehouse, tmp_path):
    rows = [raw_row(valorobservado=float(value)) for value in range(1_000)]
    lines = [",".join(map(str, row)) for row in rows]
    # Deliberately leave a quote unclosed in one record.
    lines[1] = lines[1].replace("ALFA", '"ALFA')
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "export.csv").write_text(
        "\n".join([HEADER, *lines]), encoding="utf-8"
    )
    assert_rows(
        ingest.load_staging(str(tmp_path / "inbox"), warehouse), rows[:1] + rows[2:]
    )
    assert_rows(ingest.read_corrupt_records(warehouse).drop("archivo"), [(lines[1],)])


def test_empty_inbox_produces_empty_staging_table(warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    staging_df = ingest.load_staging(str(tmp_path / "inbox"), warehouse)
    assert staging_df.columns == RAW_EXPORT_SCHEMA.names and staging_df.isEmpty()


def test_model_csv_preserves_leading_zeros_and_rejects_wrong_header(spark, tmp_path):
    (tmp_path / "good.csv").write_text("id;nombre\n0042;RÍO\n0043;\n", encoding="utf-8")
    (tmp_path / "swapped.csv").write_text("nombre;id\nRÍO;0042\n", encoding="utf-8")
    schema = RELATIONAL_SCHEMAS["sensores"]
    assert_rows(
        csv_files.read_model_csv(spark, str(tmp_path / "good.csv"), schema),
        [("0042", "RÍO"), ("0043", "")],
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_model_csv(spark, str(tmp_path / "swapped.csv"), schema).collect()


def test_json_import_loads_arrays_and_rejects_truncated_file(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pretty_json = json.dumps(
        [{"codigo": "0042", "nombre": "RÍO"}, {"codigo": ""}, {"nombre": None}],
        indent=2,
    )
    (inbox / "a.json").write_text(f"\n{pretty_json}\n\n")
    (inbox / "b.json").write_text("[\n]", encoding="utf-8-sig")
    expected = [("0042", "RÍO"), ("", None), (None, None)]
    assert_rows(ingest.import_collection(str(inbox), "sensores", warehouse), expected)
    (inbox / "c.json").write_text(pretty_json[:-8])
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        ingest.import_collection(str(inbox), "sensores", warehouse)
    assert_rows(warehouse.read("sensores"), expected)


# Deliberately malformed files.
@pytest.mark.parametrize(
    "text",
    [
        "[{}] x",
        "[{}]\n[{}]",
        "[{}]}",
        "{}\n{}",
        "[{}, null]",
        "null",
        '[{"codigo": "x"}]',
    ],
)
def test_json_import_requires_single_valid_array(warehouse, tmp_path, text):
    (tmp_path / "zonas.json").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING|Not one array"):
        ingest.import_collection(str(tmp_path / "zonas.json"), "zonas", warehouse)


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (exports.export_csv, exports.read_csv_export),
        (exports.export_json, exports.read_json_export),
    ],
)
def test_export_replaces_previous_version_atomically(spark, tmp_path, write, read):
    path = str(tmp_path / "export")
    write(spark, model(spark, hourly_readings([1, 2, 3])), path)
    new_tables = model(spark, hourly_readings([4]))
    with pytest.raises(Exception, match="stopped on purpose"):
        write(
            spark,
            {
                **new_tables,
                "observaciones": inject_failure(new_tables["observaciones"]),
            },
            path,
        )
    assert read(spark, path)["observaciones"].count() == 3
    write(spark, new_tables, path)
    assert read(spark, path)["observaciones"].count() == 1


def test_exported_files_match_documented_format(spark, tmp_path):
    tables = model(spark, [reading(time_at(hours=5, microseconds=1999), 20.5)])
    exports.export_csv(spark, tables, str(tmp_path / "csv"))
    exports.export_json(spark, tables, str(tmp_path / "json"))

    def read_lines(export_dir, table_name):
        files = Path(
            VersionedExport(spark, str(tmp_path / export_dir)).current(), table_name
        ).glob("part-*")
        return [
            line
            for file in files
            for line in file.read_text(encoding="utf-8").splitlines()
        ]

    assert set(read_lines("csv", "observaciones")) == {
        "id;estacion_id;sensor_id;valor;unidad_medida;fecha",
        "1;A;01;20.5;°C;2024-03-01T05:00:00.001999",
    }
    (document,) = map(json.loads, read_lines("json", "observaciones"))
    assert (document["codigo"], document["sensor_codigo"], document["fecha"]) == (
        1,
        "01",
        "2024-03-01T05:00:00.001Z",
    )


def test_materialize_writes_to_scratch_dir(spark, at_scale):
    (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(scratch.get_scratch_dir(spark)).name in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
