"""Streaming ingestion of API responses into the bronze layer."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.keys import fetch_sort_key
from railtally.models.bronze import with_route_key
from railtally.plans.quarantine import REJECTED_RESPONSES
from railtally.sources.inputs import FEED_RESPONSES
from railtally.sources.partitions import Scope
from railtally.sources.responses import (
    FEED_DAY,
    is_loadable,
    judge_responses,
    latest_responses,
)
from railtally.sources.scratch import COMPRESSION
from railtally.sources.warehouse import Table, Warehouse
from railtally.streaming.jobs import StreamJob


class LiveBronze(StreamJob):
    """Load the runs from the latest loadable response per feed and day; quarantine invalid ones.

    `loaded` tracks the response used for each feed and day, even if it had no runs, so an older,
    late-arriving response cannot overwrite newer data. It is written last, so a batch that fails
    before that point is simply reprocessed.
    """

    source = FEED_RESPONSES
    table = Table("bronze", "live_runs", partition="departure_date")
    loaded = Table("state", "loaded_responses", partition="departure_date")

    def prepare(self, df: DataFrame) -> DataFrame:
        return judge_responses(df)

    @contextmanager
    def holding(self, batch_df: DataFrame, staging_dir: str) -> Iterator[DataFrame]:
        """Stage the batch as Parquet so each step gets column pruning and splittable reads.

        Caching would store each task's parsed runs in one block many times their size on disk.
        """
        batch_df.write.parquet(staging_dir, mode="overwrite", compression=COMPRESSION)
        try:
            yield batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                staging_dir
            )
        finally:
            batch_df.sparkSession.range(0).write.parquet(staging_dir, mode="overwrite")

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.filter(~is_loadable()).drop("runs")
        warehouse.append_missing(REJECTED_RESPONSES, rejected_df, ["fetch_id"])

        request_cols = [*FEED_DAY, "fetched_at", "fetch_id"]
        loadable_df = batch_df.filter(is_loadable())
        latest_df = latest_responses(loadable_df.select(*request_cols))
        updates_df = warehouse.outranking(
            self.loaded, latest_df, ["feed_id"], fetch_sort_key()
        )
        scope = Scope.of(updates_df, "departure_date", ["feed_id"])
        payloads_df = scope.inside(
            latest_responses(loadable_df.select(*request_cols, "runs"))
        )
        runs_df = with_route_key(
            payloads_df.select(F.inline("runs"), *FEED_DAY, "fetch_id")
        )
        warehouse.replace_groups(self.table, scope, runs_df)
        warehouse.replace_groups(self.loaded, scope, updates_df)

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.table)
