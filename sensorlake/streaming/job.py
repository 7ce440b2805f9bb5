"""Base class for streaming jobs: triggers, checkpointing and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorlake.sources.tables import Table, empty_dataframe

# Converts a raw micro-batch, such as a list of file names, into the job's input rows.
BatchReader = Callable[[DataFrame], DataFrame]


def _identity_reader(batch: DataFrame) -> DataFrame:
    return batch


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so executor loss is recoverable."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """Incrementally updates one table from a stream. The checkpoint is stored in the table's directory."""

    def __init__(self, table: Table):
        self.table = table

    @abstractmethod
    def prepare(self, batch: DataFrame) -> DataFrame:
        """Transform a micro-batch into the input for `store`. The result is cached until it is written."""

    @abstractmethod
    def store(self, prepared_df: DataFrame, batch_id: int | None) -> None:
        """Write a prepared micro-batch. The last step must publish the table with this batch ID."""

    def read(self) -> DataFrame:
        """Return the current contents of the table without its partition column."""
        return self.table.read().drop(self.table.partition_by)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, skipping it if it has already been committed."""
        if not self.table.has_batch(batch_id):
            with cached(self.prepare(batch)) as prepared_df:
                self.store(prepared_df, batch_id)

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        batch_reader: BatchReader = _identity_reader,
    ) -> StreamingQuery:
        """Start or resume the query. ``every`` is a trigger interval such as "1 minute"; the default is availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(batch_reader(batch), batch_id)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.table.path}/_stream"
        )

    def run(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        batch_reader: BatchReader = _identity_reader,
    ) -> DataFrame:
        """Start the query, await termination and return the table, which is empty if no data has arrived."""
        self.start(stream_df, every, batch_reader).awaitTermination()
        if not self.table.exists():
            self.store(
                self.prepare(
                    batch_reader(empty_dataframe(self.table.spark, stream_df.schema))
                ),
                None,
            )
        return self.read()
