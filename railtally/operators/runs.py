"""Deduplicate and flatten nested runs to one row per run, event or pair of adjacent events.

Callers specify the columns and event fields they need. Only those are read, and any expressions
are evaluated before the shuffle that selects the latest version of each run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import ColumnOrName, array_size_or_zero, all_not_null
from railtally.functions.events import select_event_fields, is_arrival, is_departure
from railtally.functions.keys import (
    RUN_KEY,
    date_from_run_key,
    route_key,
    run_key_string,
    version_sort_key,
)
from railtally.operators.joins import split_possible_duplicates

MAX_UNCOLLAPSED_DUPLICATES = 20


def current_runs(runs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the key and `columns` (default: all) of each run's highest version.

    Rows with a null key column are dropped. Partial aggregation keeps one row per run in each
    task before the shuffle, so even a run with millions of duplicates is sent once per task.
    """
    columns = columns or [name for name in runs.columns if name not in RUN_KEY]
    return (
        runs.filter(all_not_null(*RUN_KEY))
        .select(*RUN_KEY, "version", F.struct(*columns).alias("run"))
        .groupBy(*RUN_KEY)
        .agg(F.max_by("run", version_sort_key()).alias("run"))
        .select(*RUN_KEY, "run.*")
    )


def deduplicate_wide_runs(runs: DataFrame) -> DataFrame:
    """Like `current_runs`, for wide, materialized rows. Unique runs skip the sort and shuffle."""
    unique_runs, deduplicated_runs = split_current_runs(runs)
    return unique_runs.unionByName(deduplicated_runs)


def split_current_runs(
    runs: DataFrame, repeats: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return `deduplicate_wide_runs` in two parts: unshuffled unique runs and deduplicated runs.

    `repeats` is the result of `find_duplicate_routes` for these runs, if already computed.
    """
    keyed_runs = runs.filter(all_not_null(*RUN_KEY))
    if repeats is None:
        unique_runs, possible_duplicates = split_possible_duplicates(
            keyed_runs, RUN_KEY
        )
    else:
        parts = split_possible_duplicates(
            keyed_runs.withColumn("route_sk", route_key()), ["route_sk"], repeats
        )
        unique_runs, possible_duplicates = (
            part.select(*runs.columns) for part in parts
        )
    return unique_runs, current_runs(possible_duplicates)


def find_duplicate_routes(
    runs: DataFrame, flag_expr: Column | bool = False
) -> DataFrame:
    """Find each `route_sk` that has multiple `rows` or is `flagged` by the aggregate `flag_expr`.

    Steps that need duplicate detection can share this result instead of each scanning the runs.
    Rows without a `route_sk` are grouped by their remaining key columns and version.
    """
    fallback_key = F.when(
        ~all_not_null(*RUN_KEY), F.concat_ws(" ", *RUN_KEY, "version")
    )
    run_date = date_from_run_key().alias("run_date")
    return (
        runs.groupBy(run_key_string(), fallback_key)
        .agg(
            route_key(),
            run_date,
            F.count("*").alias("rows"),
            F.lit(flag_expr).alias("flagged"),
        )
        .filter((F.col("rows") > 1) | F.col("flagged"))
        .select("route_sk", "run_date", "rows", "flagged")
    )


def collapse_duplicates(
    runs: DataFrame, *columns: ColumnOrName, repeats: DataFrame | None = None
) -> DataFrame:
    """Return the run key, version and `columns`, with the number of `copies` each row represents.

    Hashes of key and version are counted first. Unless a run may have enough duplicates to skew a
    downstream task, each duplicate remains a separate row and nothing else is shuffled. Passing
    `repeats`, from `find_duplicate_routes`, skips that count if no route exceeds the limit.
    """

    def is_within_limit(counts: DataFrame) -> bool:
        return counts.filter(F.col("rows") > MAX_UNCOLLAPSED_DUPLICATES).isEmpty()

    dedup_keys = [*RUN_KEY, "version"]
    hash_counts = runs.groupBy(F.xxhash64(*dedup_keys)).agg(F.count("*").alias("rows"))
    if (repeats is not None and is_within_limit(repeats)) or is_within_limit(
        hash_counts
    ):
        return runs.select(*dedup_keys, F.lit(1).cast("long").alias("copies"), *columns)
    return (
        runs.select(*dedup_keys, F.struct(*columns).alias("run"))
        .groupBy(*dedup_keys)
        .agg(F.any_value("run").alias("run"), F.count("*").alias("copies"))
        .select(*dedup_keys, "copies", "run.*")
    )


def explode_events(runs: DataFrame) -> DataFrame:
    """Explode `events` into one row per event, with a zero-based `event_pos` and its fields."""
    run_columns = [name for name in runs.columns if name != "events"]
    # For a plain explode Spark adds a filter for empty arrays, which computes the array twice more.
    exploded = runs.select(
        *run_columns, F.posexplode_outer("events").alias("event_pos", "event")
    )
    return exploded.filter(all_not_null("event_pos")).select(
        *run_columns, "event_pos", "event.*"
    )


def get_all_events(
    runs: DataFrame, fields: Sequence[str], run_columns: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the events of every row, including duplicates and superseded versions."""
    return explode_events(runs.select(*run_columns, select_event_fields(*fields)))


def get_current_events(
    runs: DataFrame, fields: Sequence[str], run_columns: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the events of current runs, each with its run key."""
    return explode_events(
        current_runs(runs, *run_columns, select_event_fields(*fields))
    )


def explode_adjacent_pairs(
    runs: DataFrame, event_alias: str, next_alias: str
) -> DataFrame:
    """Explode `events`, pairing each with its successor as structs `event_alias`, `next_alias`."""
    next_events = F.slice("events", 2, array_size_or_zero("events"))
    pairs = F.arrays_zip(
        F.col("events").alias(event_alias), next_events.alias(next_alias)
    )
    return explode_events(runs.withColumn("events", pairs))


def get_current_legs(
    runs: DataFrame,
    fields: Sequence[str] = (),
    run_columns: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the legs of current runs."""
    events = select_event_fields("stationShortCode", "type", *fields)
    return explode_legs(current_runs(runs, *run_columns, events))


def explode_legs(runs: DataFrame) -> DataFrame:
    """Return one row per `departure` in `events` that is directly followed by an `arrival`."""
    return (
        explode_adjacent_pairs(runs, "departure", "arrival")
        .withColumn("from_station", F.col("departure.stationShortCode"))
        .withColumn("to_station", F.col("arrival.stationShortCode"))
        .filter(is_departure("departure.type") & is_arrival("arrival.type"))
        .filter(all_not_null("from_station", "to_station"))
    )


def get_current_visits(
    runs: DataFrame,
    fields: Sequence[str] = (),
    run_columns: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return each stopping `arrival` directly followed by a `departure` from the same station."""
    events = select_event_fields("stationShortCode", "type", "trainStopping", *fields)
    return (
        explode_adjacent_pairs(
            current_runs(runs, *run_columns, events), "arrival", "departure"
        )
        .withColumn("stationShortCode", F.col("arrival.stationShortCode"))
        .filter(is_arrival("arrival.type") & F.col("arrival.trainStopping"))
        .filter(is_departure("departure.type"))
        .filter(F.col("stationShortCode") == F.col("departure.stationShortCode"))
    )
