"""Tests for streaming jobs: late data handling and exactly-once results after failures."""

import math
import os
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from sensorlake.plans.ingest import QUARANTINE
from sensorlake.plans.migrate import REFUSED
from sensorlake.queries import arrivals
from sensorlake.schemas import TIME_SERIES_SCHEMA
from sensorlake.sources.inbox import read_parquet_stream
from sensorlake.sources.tables import Table
from sensorlake.streaming.summaries import DailyAverages
from tests.builders import (
    PLACES,
    arrow_table,
    time_at,
    hourly_readings,
    with_ids,
    object_id,
    raw_row,
    reading,
    reading_document,
    write_dataset,
)
from tests.comparison import assert_rows


class Inbox:
    """A streaming source directory that tests write to one file at a time."""

    def __init__(self, folder):
        folder.mkdir()
        self.path = str(folder)
        self._files = 0
        self._documents = 0

    def deliver(self, table_name, rows):
        self._files += 1
        if table_name == "datos_provisionales":
            pyarrow.csv.write_csv(
                arrow_table(table_name, rows), f"{self.path}/{self._files}.csv"
            )
        else:
            # Spark ignores names with a leading dot, so a running stream never reads a partially written file.
            pyarrow.parquet.write_table(
                arrow_table(table_name, rows), f"{self.path}/.partial"
            )
            os.rename(f"{self.path}/.partial", f"{self.path}/{self._files}.parquet")

    def deliver_measurements(self, *rows):
        start_id, self._documents = self._documents, self._documents + len(rows)
        self.deliver(
            "mediciones",
            [(object_id(row_id), *row) for row_id, row in enumerate(rows, start_id)],
        )


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def follow(spark, inbox, warehouse):
    """Return a function that runs a job on all available inbox files, one file per micro-batch."""
    return lambda job, *args: job(
        spark, inbox.path, warehouse.folder, *args, files_per_batch=1
    )


@pytest.fixture(params=["before_publishing", "after_publishing"])
def interrupt(request, follow, monkeypatch):
    """Return a function that runs a job and fails it just before or after the given table commits its second batch."""

    def run_with_failure(job, table_name):
        original_publish = Table.publish

        def failing_publish(table, version):
            should_fail = table.path.endswith(table_name) and version.last_batch == 1
            if not should_fail or request.param == "after_publishing":
                original_publish(table, version)
            if should_fail:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(Table, "publish", failing_publish)
            follow(job)

    return run_with_failure


def test_empty_inbox_produces_empty_table_that_accepts_later_batches(inbox, follow):
    assert follow(arrivals.follow_daily_averages).isEmpty()
    inbox.deliver_measurements(reading(time_at(), 20))
    assert follow(arrivals.follow_daily_averages).count() == 1


def test_daily_averages_recover_from_failure(inbox, follow, interrupt):
    inbox.deliver_measurements(
        reading(time_at(), 20),
        reading(time_at(90), math.nan),
        reading(time_at(), 5, None),
    )
    inbox.deliver_measurements(
        reading(time_at(hours=1), 20.25), reading(time_at(hours=2), None)
    )
    interrupt(arrivals.follow_daily_averages, "promedios_diarios")
    expected = [
        ("A", time_at().date(), 20.12, 20, 20.25, 3),
        ("A", time_at(90).date(), None, None, None, 1),
    ]
    assert_rows(follow(arrivals.follow_daily_averages), expected)


def test_ingestion_recovers_from_failure_and_quarantines_once(
    inbox, follow, interrupt, warehouse
):
    inbox.deliver(
        "datos_provisionales", [raw_row(), raw_row(), raw_row(valorobservado=None)]
    )
    reformatted_row = raw_row(fechaobservacion="3/1/2024 12:00:00 AM")
    inbox.deliver(
        "datos_provisionales",
        [
            reformatted_row,
            raw_row(valorobservado=21.0),
            *[raw_row(fechaobservacion="?")] * 2,
        ],
    )
    interrupt(arrivals.follow_export, "lecturas")
    assert_rows(
        follow(arrivals.follow_export), [reading(time_at(), 20), reading(time_at(), 21)]
    )
    assert_rows(
        warehouse.read(QUARANTINE).select("motivo", "copias"),
        [("con_nulos", 1), ("fecha_invalida", 2)],
    )


def test_corrupt_record_is_quarantined_despite_valid_reading_fields(
    inbox, follow, warehouse
):
    inbox.deliver("datos_provisionales", [raw_row()])
    with open(f"{inbox.path}/1.csv", "a", encoding="utf-8") as file:
        # A deliberately malformed record with an extra field.
        print(*raw_row(valorobservado=21.0), "x", sep=",", file=file)
    assert_rows(follow(arrivals.follow_export), [reading(time_at(), 20)])
    assert_rows(warehouse.read(QUARANTINE).select("motivo"), [("ilegible",)])


def test_running_stream_picks_up_new_files(spark, inbox, warehouse):
    job = DailyAverages(warehouse)
    query = job.start(
        read_parquet_stream(spark, inbox.path, TIME_SERIES_SCHEMA),
        every="100 milliseconds",
    )
    try:
        for day in (1, 2):
            inbox.deliver_measurements(reading(time_at(day), 20))
            query.processAllAvailable()
            assert job.read().count() == day
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job", [arrivals.follow_export, arrivals.follow_daily_averages]
)
def test_late_file_is_processed_regardless_of_age(inbox, follow, job):
    for day in (1, 2):
        if job is arrivals.follow_export:
            inbox.deliver("datos_provisionales", [raw_row(valorobservado=float(day))])
        else:
            inbox.deliver_measurements(reading(time_at(day), 20))
        for late_file in Path(inbox.path).glob("2.*"):
            os.utime(late_file, (0, time_at(-3_650).timestamp()))
        assert follow(job).count() == day


def test_older_reading_does_not_overwrite_latest(inbox, follow):
    inbox.deliver_measurements(reading(time_at(1), 20), reading(time_at(1), None))
    follow(arrivals.follow_latest_readings)
    inbox.deliver_measurements(reading(time_at(), 30))
    assert_rows(
        follow(arrivals.follow_latest_readings),
        [("A", "01", object_id(1), time_at(1), None, "°C", 3)],
    )


def test_late_reading_merges_two_sessions(inbox, follow):
    after_gap = time_at(3, microseconds=1)
    inbox.deliver_measurements(
        reading(time_at(), 1), reading(time_at(2), 1), reading(after_gap, 1)
    )
    assert follow(arrivals.follow_reporting_sessions).count() == 3
    inbox.deliver_measurements(reading(time_at(1), None))
    assert_rows(
        follow(arrivals.follow_reporting_sessions),
        [("A", time_at(), time_at(2), 3), ("A", after_gap, after_gap, 1)],
    )


def test_zone_means_include_each_reading_in_three_sliding_windows(
    inbox, follow, tmp_path
):
    for row in with_ids(
        [
            reading(time_at(minutes=30), 10),
            reading(time_at(hours=1), 20, "B"),
            reading(time_at(), 127),
        ]
    ):
        inbox.deliver("observaciones", [row])
    means_df = follow(
        arrivals.follow_zone_means, write_dataset(tmp_path / "places", PLACES)
    )
    expected = [(-1, 1, 10), (0, 2, 15), (1, 2, 15), (2, 1, 20)]
    assert_rows(
        means_df,
        [
            (1, "RÍO ALTO", time_at(hours=hour), count, mean)
            for hour, count, mean in expected
        ],
    )


def test_each_outlier_raises_one_alert(inbox, follow, tmp_path):
    history_dir = write_dataset(
        tmp_path / "history",
        {"observaciones": with_ids(hourly_readings([18, 19, 20, 21, 22]))},
    )
    high_outlier = raw_row(valorobservado=30.0)
    inbox.deliver(
        "datos_provisionales",
        [
            high_outlier,
            high_outlier,
            raw_row(valorobservado=24.0),
            raw_row(codigoestacion="B"),
        ],
    )
    inbox.deliver(
        "datos_provisionales",
        [high_outlier, raw_row(valorobservado=0.0, unidadmedida=None)],
    )
    alerts_df = follow(arrivals.follow_outliers, history_dir).select(
        "valor", "tipo_outlier", "limite_inferior"
    )
    assert_rows(alerts_df, [(30, "Outlier alto", 16), (0, "Outlier bajo", 16)])


@pytest.mark.parametrize("first", [(5, 6, 7), (1, 8, 9)])
def test_deduplication_keeps_lowest_delivery_id_in_either_arrival_order(
    inbox, follow, interrupt, warehouse, first
):
    def write_documents(*documents):
        inbox.deliver(
            "documentos_entrantes",
            [
                (delivery_id, "observaciones", payload)
                for delivery_id, payload in documents
            ],
        )

    # Synthetic documents, some deliberately invalid or malformed.
    payloads = {
        1: reading_document(1, fecha={"$date": "2024-04-10T00:00:00Z"}),
        5: reading_document(1, nota={"texto": "é"}).replace(", ", ",\n  "),
        6: reading_document(2),
        7: reading_document(3, valor=None),
        8: reading_document(2, nota=[1]),
        9: "{",
    }
    write_documents(*((delivery_id, payloads[delivery_id]) for delivery_id in first))
    follow(arrivals.follow_documents)
    write_documents(*(entry for entry in payloads.items() if entry[0] not in first))
    interrupt(arrivals.follow_documents, "mediciones")

    stored_df = follow(arrivals.follow_documents).select("_id", "entrega_id", "fecha")
    assert_rows(
        stored_df, [(object_id(1), 1, time_at(40)), (object_id(2), 6, time_at())]
    )
    rejections = {
        5: ("duplicate_id", None),
        8: ("duplicate_id", None),
        7: ("invalid", "valor"),
        9: ("malformed", None),
    }
    assert_rows(
        warehouse.read(REFUSED),
        [
            (n, "observaciones", payloads[n], *reason)
            for n, reason in rejections.items()
        ],
    )
