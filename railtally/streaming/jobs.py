"""Base classes for streaming jobs.

Messages may be redelivered or arrive days late, and must still count exactly once. No watermark
can guarantee that, and without one Spark's state store would grow without bound. The jobs
therefore keep their state in date-partitioned warehouse tables, and each micro-batch touches only
the affected dates and keys. Every step is idempotent, because Spark replays interrupted batches.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railtally.operators.frames import create_empty_df
from railtally.sources.inputs import Input
from railtally.sources.partitions import Scope
from railtally.sources.scratch import generate_unique_name
from railtally.sources.warehouse import Table, Warehouse


class StreamJob(ABC):
    """Base class for jobs that update `table` from a stream with the schema of `source`."""

    source: Input
    table: Table

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply stateless filters and projections to the incoming rows."""

    @abstractmethod
    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the warehouse tables."""

    @contextmanager
    def holding(self, batch_df: DataFrame, staging_dir: str) -> Iterator[DataFrame]:
        """Cache a batch while it is processed. `staging_dir` is exclusive to the running job."""
        try:
            yield batch_df.persist()
        finally:
            batch_df.unpersist()

    def result(self, warehouse: Warehouse) -> DataFrame:
        """Return the job's current output."""
        return warehouse.read(self.table).drop(self.table.partition)

    def start(
        self, warehouse: Warehouse, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the job's checkpoint.

        With a trigger `interval` such as `"1 minute"`, the query runs until stopped. Without one,
        it processes all available data and terminates.
        """
        staging_dir = f"{warehouse.folder}/batches/{generate_unique_name()}"

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self.holding(batch_df, staging_dir) as persisted_df:
                self.apply(
                    warehouse.in_session(batch_df.sparkSession), persisted_df, batch_id
                )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(apply_batch)
            .queryName(warehouse.name_of(self.table))
            .option(
                "checkpointLocation",
                f"{warehouse.folder}/checkpoints/{self.table.name}",
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, warehouse: Warehouse, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(warehouse, stream_df).awaitTermination()
        if not warehouse.has(self.table):
            empty_df = self.prepare(create_empty_df(warehouse.spark, stream_df.schema))
            self.apply(warehouse, empty_df, 0)
        return self.result(warehouse)


class RecomputingJob(StreamJob):
    """A job whose output for each `keys` group depends only on that group's messages.

    Messages are appended to `log`, deduplicated on `identity`. The groups affected by a batch are
    then recomputed from the log, so the result is independent of arrival order. The log and the
    output table share the same partition column.
    """

    log: Table
    keys: Sequence[str]
    identity: Sequence[str] = ("report_id",)

    @abstractmethod
    def summarise(self, messages_df: DataFrame) -> DataFrame:
        """Compute the output rows from the full message history of the given groups."""

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_missing(self.log, batch_df, self.identity)
        scope = Scope.of(batch_df, self.log.partition, self.keys)
        summary_df = self.summarise(scope.inside(warehouse.read(self.log)))
        warehouse.replace_groups(self.table, scope, summary_df)
