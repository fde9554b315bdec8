"""The silver stop fact table, with one row per run and station."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import array_size_or_zero, nulls_last_key, all_not_null
from railtally.functions.events import select_event_fields, is_arrival, is_departure
from railtally.functions.keys import RUN_KEY, stop_key
from railtally.functions.times import timestamp_ntz_from_micros, required_micros
from railtally.operators.joins import join_skew_aware, flag_possible_duplicates
from railtally.operators.runs import explode_events
from railtally.sources.partitions import rebalance_by

DELAY_FIELDS = (
    "stationShortCode",
    "stationUICCode",
    "type",
    "scheduledTime",
    "differenceInMinutes",
)
_DETAIL_FIELDS = ("actualTime", "causes")
# In-row aggregation is O(stations x events), so longer runs use a groupBy instead.
MAX_IN_ROW_EVENTS = 1_000


def stop_facts(
    bronze: DataFrame,
    run_columns: Sequence[str] = (),
    keyless: bool = True,
    arranged_by: str | None = None,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Aggregate events into one row per `stop_sk`.

    Repeat visits, duplicate rows and conflicting versions are merged. All null-key events form one
    row, or are dropped if `keyless` is False. Delays and actual times are the maximum per event
    type, and causes are concatenated in source order. All other columns, including `run_columns`,
    come from the first event, so a stop that begins with an arrival has no `departure_schedule`.

    Only stops that may span multiple rows are shuffled. If the runs are partitioned by
    `arranged_by`, one of the `run_columns`, so are the stops. Passing precomputed `repeats` from
    `find_duplicate_routes` avoids a scan of the runs. If `keyless` is False, `repeats` must also
    include every run that matches `is_long_run`.
    """
    runs = _marked(_project_runs(bronze, run_columns, detailed=True), keyless, repeats)
    grouped_stops = _aggregate_across_rows(runs, run_columns, keyless, detailed=True)
    if arranged_by:
        grouped_stops = rebalance_by(grouped_stops, arranged_by)
    return _aggregate_within_rows(runs, run_columns, detailed=True).unionByName(
        grouped_stops
    )


def build_stop_facts_from_unique_runs(bronze: DataFrame) -> DataFrame:
    """Build `stop_facts` from a table with a unique `route_sk` per row, such as a validated one.

    This skips duplicate key detection.
    """
    runs = _project_runs(bronze, (), detailed=True).withColumn(
        "may_repeat", F.lit(False)
    )
    grouped_stops = _aggregate_across_rows(runs, (), keyless=True, detailed=True)
    return _aggregate_within_rows(runs, (), detailed=True).unionByName(grouped_stops)


def build_stop_delays(bronze: DataFrame, keyless: bool = True) -> DataFrame:
    """Build the stop facts gold needs, omitting actual times and causes to read far less data."""
    runs = _marked(_project_runs(bronze, (), detailed=False), keyless)
    grouped_stops = _aggregate_across_rows(runs, (), keyless, detailed=False)
    return _aggregate_within_rows(runs, (), detailed=False).unionByName(grouped_stops)


def is_long_run() -> Column:
    """Return whether a run has too many events for in-row aggregation."""
    return array_size_or_zero("timeTableRows.stationUICCode") > MAX_IN_ROW_EVENTS


def _project_runs(
    bronze: DataFrame, run_columns: Sequence[str], detailed: bool
) -> DataFrame:
    base_columns = dict.fromkeys(["route_sk", "version", *RUN_KEY, *run_columns])
    events = select_event_fields(*DELAY_FIELDS, *(_DETAIL_FIELDS if detailed else ()))
    # Avoid `exists`: Spark would copy the events of every run before applying this filter.
    codes = F.col("timeTableRows.stationShortCode")
    has_null_station = F.array_join(codes, "") != F.array_join(
        codes, "", null_replacement="?"
    )
    return bronze.select(
        *base_columns,
        events,
        is_long_run().alias("is_long"),
        has_null_station.alias("lacks_station"),
    )


def _marked(
    runs: DataFrame, keyless: bool, repeats: DataFrame | None = None
) -> DataFrame:
    """Add the `may_repeat` flag. If `keyless` is False, it covers all runs that need a groupBy."""
    extra_condition = False if keyless else F.col("is_long")
    return flag_possible_duplicates(
        runs, ["route_sk"], also=extra_condition, repeats=repeats
    )


def _can_aggregate_in_row() -> Column:
    """Return whether a run's stops with non-null keys can be aggregated within its row."""
    return ~F.col("may_repeat") & all_not_null("route_sk") & ~F.col("is_long")


def _aggregate_within_rows(
    runs: DataFrame, run_columns: Sequence[str], detailed: bool
) -> DataFrame:
    """Aggregate stops with non-null keys for runs that share no stops with another row."""

    def events_at(station: Column) -> Column:
        return F.filter("events", lambda event: event.stationShortCode == station)

    def max_for_type(is_type: Callable[[Column], Column], field: str) -> Column:
        return F.array_max(
            F.transform("own", lambda e: F.when(is_type(e["type"]), e[field]))
        )

    stations = F.array_distinct(F.array_compact("events.stationShortCode"))
    scheduled = F.get(F.transform("own.scheduledTime", required_micros), 0)
    detail_columns = [
        max_for_type(is_arrival, "actualTime").alias("arrival_actual"),
        max_for_type(is_departure, "actualTime").alias("departure_actual"),
        F.flatten(F.array_compact("own.causes")).alias("lateness_causes"),
    ]
    return (
        runs.filter(_can_aggregate_in_row())
        .withColumn("own", F.explode_outer(F.transform(stations, events_at)))
        .filter(all_not_null("own"))
        .withColumns(
            {
                "first": F.get("own", 0),
                "scheduled": timestamp_ntz_from_micros(scheduled),
            }
        )
        .withColumn("stationShortCode", F.col("first.stationShortCode"))
        .select(
            stop_key(),
            F.col("trainNumber").alias("train_id"),
            F.col("first.stationUICCode").alias("station_id"),
            F.col("stationShortCode").alias("station_name"),
            max_for_type(is_arrival, "differenceInMinutes").alias("arrival_lateness"),
            max_for_type(is_departure, "differenceInMinutes").alias(
                "departure_lateness"
            ),
            *_schedule_columns(F.col("scheduled")),
            *(detail_columns if detailed else ()),
            *run_columns,
        )
    )


def _aggregate_across_rows(
    runs: DataFrame, run_columns: Sequence[str], keyless: bool, detailed: bool
) -> DataFrame:
    """Explode and group the events of stops that cannot be aggregated in-row."""

    def max_for_type(type_flag: str, field: str) -> Column:
        return F.max(F.when(F.col(type_flag), F.col(field)))

    # The stop key is hashed after grouping. Ordering by `route_sk` only matters for null keys.
    key_columns = ["route_sk", "stationShortCode"]
    has_key = all_not_null(*key_columns)
    source_order = nulls_last_key(
        F.when(~has_key, F.col("route_sk")), "event_pos", "version", *RUN_KEY
    )
    stop_attributes = F.struct(
        F.col("trainNumber").alias("train_id"),
        F.col("stationUICCode").alias("station_id"),
        F.col("stationShortCode").alias("station_name"),
        "type",
        required_micros("scheduledTime").alias("scheduled"),
        *run_columns,
    )
    event_causes = F.when(
        array_size_or_zero("causes") > 0, F.struct("source_order", "causes")
    )
    detail_columns = [
        max_for_type("arrives", "actualTime").alias("arrival_actual"),
        max_for_type("departs", "actualTime").alias("departure_actual"),
        F.flatten(F.sort_array(F.collect_list(event_causes)).causes).alias(
            "lateness_causes"
        ),
    ]
    needs_grouping = (
        (F.col("grouped") | F.col("lacks_station")) if keyless else F.col("may_repeat")
    )
    runs_to_group = runs.withColumn("grouped", ~_can_aggregate_in_row()).filter(
        needs_grouping
    )
    events = explode_events(runs_to_group).filter(F.col("grouped") | ~has_key)
    events = events.filter(has_key | F.lit(keyless)).select(
        *(F.when(has_key, F.col(name)).alias(name) for name in key_columns),
        source_order.alias("source_order"),
        stop_attributes.alias("identity"),
        is_arrival().alias("arrives"),
        is_departure().alias("departs"),
        "differenceInMinutes",
        *(_DETAIL_FIELDS if detailed else ()),
    )
    stops = events.groupBy(*key_columns).agg(
        F.min_by("identity", "source_order").alias("first"),
        max_for_type("arrives", "differenceInMinutes").alias("arrival_lateness"),
        max_for_type("departs", "differenceInMinutes").alias("departure_lateness"),
        F.struct(*(detail_columns if detailed else ())).alias("details"),
    )
    return stops.select(
        stop_key(),
        "first.train_id",
        "first.station_id",
        "first.station_name",
        "arrival_lateness",
        "departure_lateness",
        *_schedule_columns(timestamp_ntz_from_micros("first.scheduled")),
        "details.*",
        *(f"first.{name}" for name in run_columns),
    )


def _schedule_columns(scheduled: Column) -> list[Column]:
    return [
        F.when(is_arrival("first.type"), scheduled).alias("arrival_schedule"),
        F.when(is_departure("first.type"), scheduled).alias("departure_schedule"),
    ]


def join_stops_to_trains(stops: DataFrame, route_summaries: DataFrame) -> DataFrame:
    """Left join stops to `build_route_summaries` by train; unmatched stops get `matched` false."""
    train_attributes = route_summaries.select(
        "train_id",
        F.lit(True).alias("matched"),
        "train_category",
        "operator_code",
        "timetable_type",
        "route_length",
    )
    facts = stops.select(
        "stop_sk", "train_id", "station_name", "arrival_lateness", "departure_lateness"
    )
    return join_skew_aware(facts, train_attributes, ["train_id"], "left").fillna(
        {"matched": False}
    )
