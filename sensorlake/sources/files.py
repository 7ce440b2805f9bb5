"""Directory listings and small JSON metadata files on any Hadoop file system: local, HDFS or an object store."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

Fingerprint = dict[str, int | None]


class Folder:
    """A directory accessed with the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called ``name``."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def read_record(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_record(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists.

        The existence check and the rename are separate steps, so concurrent writers can race on an object store.
        """
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())


def fingerprint(spark: SparkSession, paths: list[str]) -> Fingerprint:
    """Return the file count, total bytes and a hash of paths, sizes and modification times, without reading files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias(
        "hash"
    )
    return (
        files_df.agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes"), metadata_hash
        )
        .first()
        .asDict()
    )
