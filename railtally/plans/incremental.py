"""Incrementally update stored tables from new run versions, without a full rebuild.

`silver.current_runs` has one row per run. Applying updates selects the new or newer versions,
refreshes the derived tables for only those runs, and upserts the versions last. If the job fails
before the upsert, a rerun detects the same changes and repeats the same replacements.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import all_not_null
from railtally.functions.events import select_event_fields
from railtally.functions.keys import (
    RUN_KEY,
    date_from_run_key,
    has_route_key_collision,
    version_sort_key,
)
from railtally.functions.times import validate_timestamp_string
from railtally.models.bronze import with_route_key
from railtally.models.corridor import (
    DEFAULT_CORRIDOR,
    Corridor,
    corridor_timeliness,
    is_corridor_candidate,
)
from railtally.models.stops import (
    DELAY_FIELDS,
    is_long_run,
    build_stop_delays,
    stop_facts,
)
from railtally.models.trains import build_route_summaries
from railtally.operators.joins import broadcast_if_small, split_possible_duplicates
from railtally.operators.runs import (
    deduplicate_wide_runs,
    find_duplicate_routes,
    split_current_runs,
)
from railtally.schemas import RUN_SCHEMA
from railtally.sources.partitions import (
    MAX_OPEN_FILES,
    Partitions,
    Scope,
    prepare_date_partitioned_write,
    rebalance_by,
    get_partition_values,
    filter_partitions,
)
from railtally.sources.scratch import materialize
from railtally.sources.warehouse import Table, Warehouse

CURRENT_RUNS = Table("silver", "current_runs", partition="run_date")
CURRENT_STOPS = Table("silver", "current_stops", partition="run_date")
CURRENT_TIMELINESS = Table("gold", "current_timeliness", partition="train_bucket")
RUNS_BY_TRAIN = Table("state", "runs_by_train", partition="train_bucket")


class DerivedTable(Protocol):
    """A table computed from current runs.

    `irregular_routes` holds the routes from `find_duplicate_routes` that have a key collision or a
    very long run. If it is omitted, a rebuild detects them from the runs.
    """

    table: Table

    def is_built(self, warehouse: Warehouse) -> bool:
        """Return whether the stored table matches this definition and can be refreshed."""

    def rebuild(
        self,
        warehouse: Warehouse,
        runs: DataFrame,
        irregular_routes: DataFrame | None = None,
    ) -> None:
        """Overwrite the table, given all runs in their stored, date-partitioned layout."""

    def refresh(
        self,
        warehouse: Warehouse,
        runs: DataFrame,
        days: Partitions,
        irregular_routes: DataFrame,
    ) -> None:
        """Update the table, given the changed runs in `days` and all runs with their route keys."""


class CurrentStops:
    """Stop facts. All stops of a changed run are replaced, so dropped stations are deleted."""

    table = CURRENT_STOPS

    def is_built(self, warehouse: Warehouse) -> bool:
        return warehouse.has(self.table)

    def rebuild(
        self,
        warehouse: Warehouse,
        runs: DataFrame,
        irregular_routes: DataFrame | None = None,
    ) -> None:
        warehouse.replace(self.table, self.stops(runs, irregular_routes), arranged=True)

    def refresh(
        self,
        warehouse: Warehouse,
        runs: DataFrame,
        days: Partitions,
        irregular_routes: DataFrame,
    ) -> None:
        partition_col = self.table.partition
        scope = Scope(runs.select(partition_col, "route_sk"), partition_col, days)
        warehouse.replace_groups(self.table, scope, self.stops(runs, irregular_routes))

    def stops(
        self, runs: DataFrame, irregular_routes: DataFrame | None = None
    ) -> DataFrame:
        partition_col = self.table.partition
        passthrough_cols = ["route_sk", partition_col]
        return stop_facts(
            runs,
            passthrough_cols,
            keyless=False,
            arranged_by=partition_col,
            repeats=irregular_routes,
        )


@dataclass(frozen=True)
class CurrentTimeliness:
    """Corridor timeliness. A route spans all of a train's runs, so whole trains are recomputed.

    Runs are read from a column-pruned version log, hash-partitioned by train into `buckets`
    buckets. An update appends to and reads only its trains' buckets. In gold, it rewrites only the
    buckets of changed trains that are or were on the corridor. Changing settings forces a rebuild.
    """

    corridor: Corridor = DEFAULT_CORRIDOR
    buckets: int = 16

    @property
    def table(self) -> Table:
        return replace(CURRENT_TIMELINESS, description=repr(self))

    def is_built(self, warehouse: Warehouse) -> bool:
        return warehouse.has(self.table) and warehouse.description_of(
            self.table
        ) == repr(self)

    def rebuild(
        self,
        warehouse: Warehouse,
        runs: DataFrame,
        irregular_routes: DataFrame | None = None,
    ) -> None:
        skip_rebalance = self.buckets < MAX_OPEN_FILES
        version_log = warehouse.replace(
            RUNS_BY_TRAIN, self._filed(runs, irregular_routes), arranged=skip_rebalance
        )
        warehouse.replace(
            self.table,
            self._timeliness(self._relevant(version_log).filter(_is_primary_entry())),
        )

    def refresh(
        self,
        warehouse: Warehouse,
        runs: DataFrame,
        days: Partitions,
        irregular_routes: DataFrame,
    ) -> None:
        log_entries = materialize(self._filed(runs, irregular_routes))
        bucket_col = self.table.partition
        warehouse.append_missing(
            RUNS_BY_TRAIN, log_entries, ["train_id", *RUN_KEY, "version"]
        )
        train_scope = Scope.of(log_entries, bucket_col, ["train_id"])
        train_scope = replace(
            train_scope, groups=broadcast_if_small(materialize(train_scope.groups))
        )
        versions = self._relevant(train_scope.inside(warehouse.read(RUNS_BY_TRAIN)))
        latest_runs = materialize(deduplicate_wide_runs(versions))
        new_rows = materialize(train_scope.inside(self._timeliness(latest_runs)))
        existing_rows = train_scope.inside(warehouse.read_for_update(self.table))
        corridor_scope = Scope.of(
            new_rows.unionByName(existing_rows), bucket_col, ["train_id"]
        )
        warehouse.replace_groups(self.table, corridor_scope, new_rows)

    def _filed(self, runs: DataFrame, irregular_routes: DataFrame | None) -> DataFrame:
        """Return log entries for each run: one for its train, one per other train on its `route_sk`.

        An unparseable scheduled time fails the job here, even if `_relevant` would drop its run.
        """

        def validate_event(event: Column) -> Column:
            return event.withField(
                "scheduledTime", validate_timestamp_string(event.scheduledTime)
            )

        train_id = F.col("trainNumber").alias("train_id")
        attribute_cols = ("trainCategory", "operatorShortCode", "timetableType")
        events = select_event_fields(*DELAY_FIELDS).alias("timeTableRows")
        pruned_runs = runs.select(
            "route_sk", *RUN_KEY, "version", *attribute_cols, events
        )
        unique_runs, possible_duplicates = split_possible_duplicates(
            pruned_runs, ["route_sk"], irregular_routes
        )
        shared_entries = possible_duplicates.join(
            possible_duplicates.select("route_sk", train_id).distinct(), "route_sk"
        )
        log_entries = self._in_bucket(
            unique_runs.select("*", train_id).unionByName(shared_entries)
        )
        return log_entries.withColumn(
            "timeTableRows", F.transform("timeTableRows", validate_event)
        )

    def _relevant(self, version_log: DataFrame) -> DataFrame:
        """Filter the log to trains that are corridor candidates or share stops with another train.

        Versions, routes and stops each need several passes, so the result is materialized once,
        in partitions sized for the filtered data rather than the full log.
        """
        is_relevant = is_corridor_candidate(self.corridor) | F.bool_or(
            ~_is_primary_entry()
        )
        trains = (
            version_log.groupBy("trainNumber")
            .agg(is_relevant.alias("matters"))
            .filter("matters")
        )
        train_numbers = broadcast_if_small(materialize(trains.select("trainNumber")))
        return materialize(
            rebalance_by(
                version_log.join(train_numbers, "trainNumber", "left_semi"), "route_sk"
            )
        )

    def _timeliness(self, runs: DataFrame) -> DataFrame:
        stops = build_stop_delays(runs, keyless=False)
        trains = build_route_summaries(runs, self.corridor.longest_code)
        return self._in_bucket(corridor_timeliness(stops, trains, self.corridor))

    def _in_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.table.partition, F.pmod(F.hash("train_id"), self.buckets)
        )


def _is_primary_entry() -> Column:
    """Return whether a log entry is keyed by its run's own train. Each run has one such entry."""
    return F.col("train_id") == F.col("trainNumber")


def _with_key_and_date(runs: DataFrame) -> DataFrame:
    """Add the `route_sk` and `run_date` columns.

    The date is extracted from the same string that `route_sk` hashes. Malformed keys that
    concatenate to the same string share their stops, so this keeps them in the same partition.
    """
    return with_route_key(runs).withColumn("run_date", date_from_run_key())


def _run_dates(runs: DataFrame) -> DataFrame:
    """Return the `run_date` of each row with a non-null key.

    All versions of a run have the same date, so no deduplication is needed.
    """
    return _with_key_and_date(
        runs.select(*RUN_KEY).filter(all_not_null(*RUN_KEY))
    ).select("run_date")


def start_tables(
    warehouse: Warehouse, runs: DataFrame, derived: Sequence[DerivedTable] = ()
) -> None:
    """Overwrite the run table with the latest versions in `runs`, and build `derived` from it."""
    partition_col = CURRENT_RUNS.partition
    runs = runs.select(*RUN_SCHEMA.names)
    duplicate_routes = None
    if derived:
        is_irregular = has_route_key_collision() | F.bool_or(is_long_run())
        duplicate_routes = materialize(
            find_duplicate_routes(runs.filter(all_not_null(*RUN_KEY)), is_irregular)
        )
    unique_runs, deduplicated_runs = map(
        _with_key_and_date, split_current_runs(runs, duplicate_routes)
    )
    prepared_runs = prepare_date_partitioned_write(
        unique_runs, partition_col, among=_run_dates(runs)
    )
    latest_runs = prepared_runs.unionByName(
        rebalance_by(deduplicated_runs, partition_col)
    )
    initial_runs = latest_runs.withColumn("outcome", F.lit("kept"))
    stored_runs = warehouse.replace(CURRENT_RUNS, initial_runs, arranged=True)
    for view in derived:
        view.rebuild(warehouse, stored_runs, duplicate_routes.filter("flagged"))


def select_effective_updates(stored_runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that insert a run or increase its version, with the `outcome` to store.

    The outcome is relative to the initial load: an `inserted` run stays `inserted` when updated.
    """
    candidates = _with_key_and_date(
        deduplicate_wide_runs(updates.select(*RUN_SCHEMA.names))
    )
    stored_versions = filter_partitions(
        stored_runs, "run_date", get_partition_values(_run_dates(updates), "run_date")
    ).select(
        *RUN_KEY,
        version_sort_key().alias("held_version"),
        F.col("outcome").alias("held_outcome")
    )
    outcome = F.when(F.col("held_outcome") != "inserted", "updated").otherwise(
        "inserted"
    )
    return (
        candidates.join(stored_versions, list(RUN_KEY), "left")
        .filter(
            F.col("held_version").isNull()
            | (version_sort_key() > F.col("held_version"))
        )
        .select(*candidates.columns, outcome.alias("outcome"))
    )


def _find_irregular_routes(changes: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Return changed routes that are very long or collide with another changed or stored run."""
    key_cols = [*RUN_KEY, "version"]
    changed_keys = changes.select(
        *key_cols, F.lit(True).alias("changed"), is_long_run().alias("is_long")
    )
    all_keys = changed_keys.unionByName(
        stored_runs.select(*key_cols), allowMissingColumns=True
    )
    is_irregular = F.bool_or("changed") & (
        has_route_key_collision() | F.bool_or("is_long")
    )
    return find_duplicate_routes(all_keys, is_irregular).filter("flagged")


def apply_updates(
    warehouse: Warehouse, updates: DataFrame, derived: Sequence[DerivedTable] = ()
) -> None:
    """Upsert `updates` into the run table and refresh the affected rows of the `derived` tables.

    The operation is idempotent, and the result does not depend on update order or batching.
    """
    stored_runs = warehouse.read_for_update(CURRENT_RUNS)
    changes = materialize(select_effective_updates(stored_runs, updates))
    upsert_scope = Scope.of(changes, "run_date", RUN_KEY)
    # `changes` has one row per run, so its keys need no deduplication.
    upsert_scope = replace(
        upsert_scope, groups=changes.select(upsert_scope.groups.columns)
    )
    if derived:
        days = upsert_scope.partitions
        irregular_routes = materialize(
            _find_irregular_routes(
                changes, filter_partitions(stored_runs, "run_date", days)
            )
        )
        irregular_scope = Scope.of(irregular_routes, "run_date", ["route_sk"])
        affected_runs = materialize(
            upsert_scope.beside(irregular_scope.inside(stored_runs))
        ).unionByName(changes)
        for view in derived:
            if not view.is_built(warehouse):
                view.rebuild(warehouse, stored_runs)
            view.refresh(warehouse, affected_runs, days, irregular_routes)
    warehouse.replace_groups(CURRENT_RUNS, upsert_scope, changes)
