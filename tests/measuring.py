"""Collect Spark execution metrics for a block of test code from a dedicated event log."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Metrics derived from Spark events, available once the ``logged_work`` block exits."""

    events: list[dict] = field(default_factory=list)

    def _of_kind(self, event_type: str) -> list[dict]:
        return [event for event in self.events if event["Event"].endswith(event_type)]

    @property
    def jobs(self) -> int:
        """The number of Spark jobs."""
        return len(self._of_kind("JobStart"))

    @property
    def rows_read(self) -> int:
        """Total rows read from files across all tasks."""
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in self._of_kind("TaskEnd")
        )

    @property
    def rows_shuffled(self) -> int:
        """Total shuffle rows written across all tasks."""
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"]
            for task in self._of_kind("TaskEnd")
        )
        return sum(metrics["Shuffle Records Written"] for metrics in write_metrics)

    @property
    def bytes_shuffled(self) -> int:
        """Total compressed shuffle bytes written across all tasks."""
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"]
            for task in self._of_kind("TaskEnd")
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)

    @property
    def most_rows_read(self) -> int:
        """Maximum rows read from files by a single task."""
        return max(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in self._of_kind("TaskEnd")
        )

    @property
    def most_rows_dealt(self) -> int:
        """Maximum shuffle rows read by a single task."""
        read_metrics = (
            task["Task Metrics"]["Shuffle Read Metrics"]
            for task in self._of_kind("TaskEnd")
        )
        return max(metrics["Total Records Read"] for metrics in read_metrics)

    def scans(self, path: str) -> list[str]:
        """Return the Parquet FileScan lines that reference ``path`` in the final physical plans."""
        plans = {
            event["executionId"]: plan
            for event in self.events
            if (plan := event.get("physicalPlanDescription"))
        }
        final_plans = "\n".join(
            plan.partition("== Initial Plan ==")[0] for plan in plans.values()
        )
        return [
            line
            for line in re.findall("FileScan parquet .*", final_plans)
            if path in line
        ]


@contextmanager
def logged_work(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Log Spark events to an empty ``folder`` during the block and populate the yielded metrics on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args)
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    metrics.events.extend(
        map(json.loads, (folder / "events").read_bytes().splitlines())
    )


def corrupt_files_except(folder: str, *keep_substrings: str) -> None:
    """Corrupt every Parquet file under ``folder`` unless its path contains one of ``keep_substrings``."""
    for path in Path(folder).rglob("*.parquet"):
        if not any(substring in str(path) for substring in keep_substrings):
            path.write_bytes(b"deliberately damaged, so that reading it would fail")
