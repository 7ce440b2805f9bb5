"""Check that ID lookups are exact and their cost scales with batch size, not history. All documents are synthetic."""

import pytest
from pyspark.sql import functions as F

from sensorlake.plans.collections import insert_documents
from sensorlake.plans.migrate import REFUSED, enforce_rules, open_time_series
from sensorlake.sources import key_index
from sensorlake.sources.key_index import KeyIndex
from sensorlake.streaming.ingest import DocumentIngestion
from tests.builders import make_measurements_df, object_id, reading_document, table
from tests.comparison import assert_rows
from tests.measuring import corrupt_files_except


def with_object_ids(df):
    return df.select(F.format_string("%024x", "id").alias("_id"), "id")


def make_station_documents(spark, ids):
    return table(
        spark, "estaciones_doc", [(object_id(i), None, None, None, None) for i in ids]
    )


def test_small_lookup_reads_few_rows_from_large_index(spark, warehouse, measure):
    documents_table = warehouse.table("documents")
    documents_table.replace(with_object_ids(spark.range(0, 2_000_000, 2)))
    index = KeyIndex(documents_table, warehouse.path("index"), "_id string, id long")
    index.catch_up()
    corrupt_files_except(documents_table.path)

    missing_ids = range(1, 2_000_000, 20_000)
    existing_ids = range(0, 2_000_000, 20_000)
    with measure() as metrics:
        assert_rows(index.find(make_station_documents(spark, missing_ids)), [])
    assert metrics.rows_read < 5_000
    with measure() as metrics:
        assert_rows(
            index.find(make_station_documents(spark, existing_ids)),
            [(object_id(i), i) for i in existing_ids],
        )
    assert 100 <= metrics.rows_read < 25_000
    for count in (1_200, 6_000):
        assert (
            index.find(make_station_documents(spark, range(count))).count()
            == count // 2
        )


def test_large_batch_shuffle_does_not_grow_with_history(
    spark, warehouse, measure, at_scale
):
    incoming_df = with_object_ids(spark.range(-19_000, 1_000, numPartitions=2))
    rows_shuffled = []
    for history_size in (50_000, 500_000):
        documents_table = warehouse.table(f"documents_{history_size}")
        documents_table.replace(with_object_ids(spark.range(history_size)))
        index = KeyIndex(
            documents_table,
            warehouse.path(f"index_{history_size}"),
            "_id string, id long",
        )
        index.catch_up()
        with measure() as metrics:
            assert_rows(
                index.find(incoming_df), [(object_id(i), i) for i in range(1_000)]
            )
        rows_shuffled.append(metrics.rows_shuffled)
    assert rows_shuffled[1] < rows_shuffled[0] + 100 < 45_000


def test_index_tracks_appends_and_rewrites_and_merges_runs(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(key_index, "_SHARD_ROWS", 25)
    documents_table = warehouse.table("documents", partition_by="part")
    index = KeyIndex(
        documents_table, warehouse.path("index"), "_id string, part long, note string"
    )
    assert index.find(make_station_documents(spark, [1])).isEmpty()
    for start in range(0, 70, 10):
        documents_table.append(
            with_object_ids(spark.range(start, start + 10, numPartitions=1)).withColumn(
                "part", F.col("id") % 2
            )
        )
        index.catch_up()
    assert [
        row_count
        for _, row_count, _ in warehouse.table("index").version().notes["runs"]
    ] == [50, 20]

    documents_table.rewrite(
        documents_table.read().filter("id = 3").withColumn("part", F.col("part") + 4),
        ["1"],
    )
    expected = [
        (object_id(3), 5, None),
        *((object_id(i), 0, None) for i in range(0, 70, 2)),
    ]
    assert_rows(
        index.find(make_station_documents(spark, [*range(100), 3, 4])), expected
    )
    documents_table.compact()
    assert_rows(index.find(make_station_documents(spark, range(1_000))), expected)
    assert index.find(make_station_documents(spark, [])).isEmpty()


def as_a_stream_batch(incoming, warehouse):
    job = DocumentIngestion(warehouse)
    job.apply(incoming, job.table.version().last_batch + 1)


@pytest.mark.parametrize(
    "deliver", [enforce_rules, insert_documents, as_a_stream_batch]
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, warehouse, measure, deliver
):
    def make_batch_df(id_pairs):
        rows = [
            (
                delivery_id,
                "observaciones",
                "{" if delivery_id % 9 == 5 else reading_document(n),
            )
            for delivery_id, n in id_pairs
        ]
        return table(spark, "documentos_entrantes", rows)

    rows_read = []
    for history_size in (5_000, 50_000):
        store = warehouse.section(str(history_size))
        open_time_series(store).replace(make_measurements_df(spark, []))
        deliver(make_batch_df(enumerate(range(history_size))), store)
        with measure() as metrics:
            deliver(
                make_batch_df(
                    enumerate(range(history_size, history_size + 100), history_size)
                ),
                store,
            )
        rows_read.append(metrics.rows_read)
    assert rows_read[1] < rows_read[0] + 1_000 < 3_000

    deliver(
        make_batch_df([(90_000, 7), (90_001, history_size + 7), (90_002, 5)]), store
    )
    rejected_df = (
        store.read(REFUSED)
        .filter("entrega_id >= 90000")
        .select("entrega_id", "resultado")
    )
    assert_rows(rejected_df, [(90_000, "duplicate_id"), (90_001, "duplicate_id")])
