"""Streaming jobs that consume run versions, each a full snapshot of a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import (
    all_of,
    is_true,
    last_element,
    array_size_or_zero,
    all_not_null,
)
from railtally.functions.events import select_event_fields, is_arrival
from railtally.functions.keys import RUN_KEY, version_sort_key
from railtally.functions.times import (
    timestamp_ntz_from_micros,
    epoch_micros,
    floor_timestamp,
    minutes,
)
from railtally.models.bronze import with_run_date
from railtally.operators.frames import global_aggregate
from railtally.operators.joins import join_null_safe
from railtally.operators.ordered import min_after, with_running
from railtally.operators.runs import current_runs
from railtally.quality.suite import run_failure_conditions
from railtally.sources.inputs import RUN_UPDATES
from railtally.sources.partitions import Scope, get_partition_values
from railtally.sources.scratch import materialize
from railtally.sources.warehouse import Table, Warehouse
from railtally.streaming.jobs import RecomputingJob, StreamJob

SILENCE_THRESHOLD_MINUTES = 60


class LatestRunState(StreamJob):
    """Upsert each run's last station, delay and next station from its highest version."""

    source = RUN_UPDATES
    table = Table("gold", "run_board", partition="run_date")

    def prepare(self, df: DataFrame) -> DataFrame:
        def with_time_and_position(event: Column, index: Column) -> Column:
            passed_at = epoch_micros(event.actualTime)
            return event.withField("passed_at", passed_at).withField(
                "number", index + 1
            )

        event_fields = select_event_fields(
            "stationShortCode", "type", "actualTime", "differenceInMinutes"
        )
        past_events = F.filter(
            F.transform("events", with_time_and_position),
            lambda event: all_not_null(event.passed_at),
        )
        upcoming_events = F.slice(
            "events", F.zeroifnull("last.number") + 1, array_size_or_zero("events")
        )
        next_arrival = F.get(
            F.filter(upcoming_events, lambda event: is_arrival(event["type"])), 0
        )
        run_cols = [*RUN_KEY, "version", "runningCurrently", "cancelled"]
        run_state_df = (
            df.filter(all_not_null(*RUN_KEY))
            .select(*run_cols, event_fields)
            .withColumn("last", last_element(past_events))
            .select(
                *run_cols,
                F.col("last.stationShortCode").alias("last_station"),
                timestamp_ntz_from_micros("last.passed_at").alias("last_time"),
                F.col("last.differenceInMinutes").alias("last_delay"),
                next_arrival.stationShortCode.alias("next_station"),
            )
        )
        return with_run_date(run_state_df)

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = warehouse.outranking(
            self.table, current_runs(batch_df), RUN_KEY, version_sort_key()
        )
        warehouse.replace_groups(
            self.table, Scope.of(updates_df, "run_date", RUN_KEY), updates_df
        )


class CheckCounters(RecomputingJob):
    """Count rows received and rows that would fail the bronze checks, per publication hour.

    Duplicates must be counted, so the log stores each version once per batch with its row count.
    """

    source = RUN_UPDATES
    table = Table("gold", "check_counters", partition="published_date")
    log = Table("state", "counted_versions", partition="published_date")
    keys = ("hour_start",)
    identity = ("batch_id", "hour_start", *RUN_KEY, "version")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.col("published_at").cast("date").alias("published_date"),
            floor_timestamp("published_at", 60).alias("hour_start"),
            *RUN_KEY,
            "version",
            *(
                condition.alias(name)
                for name, condition in run_failure_conditions().items()
            ),
        )

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .groupBy("published_date", *self.identity)
            .agg(
                F.count("*").alias("received"),
                *(F.count_if(name).alias(name) for name in run_failure_conditions()),
            )
        )
        super().apply(warehouse, counts_df, batch_id)

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        version_count = F.count_distinct(F.struct(*RUN_KEY, "version"))
        counters_df = messages_df.groupBy("published_date", "hour_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("received", *run_failure_conditions())
            ),
            (F.sum("received") - version_count).alias("repeats"),
        )
        all_passed = all_of(
            F.col(name) == 0 for name in (*run_failure_conditions(), "repeats")
        )
        return counters_df.withColumn("passed", all_passed)


class SilentTrains(StreamJob):
    """Detect silences: versions of running trains followed by no update for over an hour.

    The event-time clock is the latest publication time across all runs. A running train's latest
    version stays in `waiting` until the clock is over an hour past it, and is then re-evaluated
    even if the run sends no further updates. That table holds only active trains, so batches avoid
    scanning the silences of other days. A late-arriving version within a silence retracts it.
    """

    source = RUN_UPDATES
    table = Table("gold", "silences", partition="run_date")
    log = Table("state", "heard_versions", partition="run_date")
    waiting = Table("state", "waiting_silences")
    clock = Table("state", "publication_clock", partition="published_date")

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_run_date(
            df.select(*RUN_KEY, "version", "published_at", "runningCurrently")
        )

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        versions_df = batch_df.filter(all_not_null(*RUN_KEY))
        warehouse.append_missing(self.log, versions_df, [*RUN_KEY, "version"])
        max_event_time = self._advance_clock(warehouse, batch_df)

        run_keys_df = versions_df.select("run_date", *RUN_KEY)
        pending_df = versions_df.select(
            *run_keys_df.columns, F.col("published_at").alias("silent_from")
        ).limit(0)
        if warehouse.has(self.waiting):
            pending_df = warehouse.read(self.waiting)
        timed_out_df = pending_df.filter(self._too_long_until(max_event_time)).select(
            *run_keys_df.columns
        )
        scope = Scope.of(run_keys_df.union(timed_out_df), "run_date", RUN_KEY)
        silences_df = materialize(
            self._silences(scope.inside(warehouse.read(self.log)), max_event_time)
        )
        warehouse.replace_groups(
            self.table, scope, silences_df.filter("raised").drop("raised")
        )
        unchanged_df = join_null_safe(
            pending_df, scope.groups, run_keys_df.columns, "left_anti"
        )
        new_pending_df = silences_df.filter(~F.col("raised")).select(
            *pending_df.columns
        )
        warehouse.replace(
            self.waiting, unchanged_df.union(new_pending_df).hint("rebalance")
        )

    def _advance_clock(self, warehouse: Warehouse, batch_df: DataFrame) -> Column:
        latest_df = batch_df.agg(F.max("published_at").alias("now"))
        clock_df = latest_df.withColumn("published_date", F.col("now").cast("date"))
        warehouse.append_missing(self.clock, clock_df, ["now"])
        (batch_date,) = get_partition_values(clock_df, "published_date")
        recent_df = warehouse.read(self.clock).filter(
            F.col("published_date") >= batch_date
        )
        return global_aggregate(recent_df, F.max("now"))

    @staticmethod
    def _too_long_until(end_time: Column) -> Column:
        return is_true(
            end_time - F.col("silent_from") > minutes(SILENCE_THRESHOLD_MINUTES)
        )

    def _silences(self, versions_df: DataFrame, max_event_time: Column) -> DataFrame:
        gaps_df = with_running(
            versions_df.withColumnRenamed("published_at", "silent_from"),
            RUN_KEY,
            ["silent_from", "version"],
            floor_timestamp("silent_from", 60),
            heard_again_at=min_after("silent_from"),
        )
        next_update_at = F.col("heard_again_at")
        return (
            gaps_df.withColumn(
                "raised",
                self._too_long_until(F.coalesce(next_update_at, max_event_time)),
            )
            .filter(
                F.col("runningCurrently") & (F.col("raised") | next_update_at.isNull())
            )
            .select(
                *RUN_KEY, "version", "silent_from", next_update_at, "raised", "run_date"
            )
        )
