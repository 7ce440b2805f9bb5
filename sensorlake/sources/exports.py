"""Versioned directories of CSV or JSON files for downstream systems."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from sensorlake.sources.files import Folder

_MANIFEST_PREFIX = "edition-"


class VersionedExport:
    """An export that each run replaces atomically.

    A run writes to a new subdirectory, then commits it by recording its name in a numbered ``edition-*.json``
    manifest. The highest number is the current export, so an interrupted run leaves the previous export current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._folder = Folder(spark, path)

    def _editions(self) -> list[str]:
        return [
            name for name in self._folder.names() if name.startswith(_MANIFEST_PREFIX)
        ]

    @contextmanager
    def new_edition(self) -> Iterator[str]:
        """Yield a new output path, and commit it as the current version if the block exits without an error."""
        version = len(self._editions()) + 1
        name = f"files-{version}-{uuid4().hex[:12]}"
        yield f"{self._path}/{name}"
        self._folder.create_record(
            f"{_MANIFEST_PREFIX}{version:08d}.json", {"folder": name}
        )

    def current(self) -> str:
        """Return the path of the latest committed export."""
        manifests = self._editions()
        if not manifests:
            raise FileNotFoundError(f"No export has been completed at {self._path}")
        return f"{self._path}/{self._folder.read_record(manifests[-1])['folder']}"
