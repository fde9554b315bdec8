"""The silver train dimension: each train's operator and the stations it has departed from.

A train's events are numbered by scheduled time across all its runs, and the odd-numbered events
form its route. In well-formed runs those are the departures, so two runs A-B-C give A-B-A-B.

A single window over a train's full history would run in one task. Instead, each day is numbered
independently and split into odd and even events. Which parity belongs to the route depends only on
the event count of earlier days, so the final step processes two rows per day.
Events stay in arrays throughout, because exploding them would multiply the amount of data to sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import last_element, nulls_last_key, all_not_null
from railtally.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    period_index,
    required_micros,
)
from railtally.operators.runs import collapse_duplicates

_MAX_DAY_SENTINEL = 10**9
_STATION_ARRAY_FIELDS = {"ids": "stationUICCode", "names": "stationShortCode"}


def train_dimension(bronze: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Build one row per train and category that has an event on the train's route.

    The operator and timetable type come from the category's first route event. The stop arrays
    hold the route across all categories up to this category's last event, including null stations.
    Passing precomputed `repeats` from `find_duplicate_routes` avoids a scan of the runs.
    """
    routes = _concat_daily_routes(
        _select_route_parity(_split_days_by_parity(bronze, repeats=repeats))
    )
    stop_names = F.slice("stop_names", 1, last_element("own.last_place"))
    return (
        _explode_categories(routes)
        .select(
            F.col("trainNumber").alias("train_id"),
            "train_category",
            "first.*",
            F.slice("stop_ids", 1, last_element("own.last_place")).alias("stop_ids"),
            stop_names.alias("stop_names"),
        )
        .withColumn(
            "stop_names_string",
            F.when(
                F.exists("stop_names", lambda name: name.isNotNull()),
                F.array_join("stop_names", "-"),
            ),
        )
    )


def build_route_summaries(bronze: DataFrame, longest_code: int = 0) -> DataFrame:
    """Build the train dimension rows without stop arrays, to avoid materializing full routes.

    `route_length` is the size of those arrays. `route_ends` is the comma-separated route, truncated
    per day. Its prefix and suffix match the full route for `longest_code` characters plus a comma.
    """
    end_pattern = f"(.{{{longest_code + 2}}})"

    def truncate_route(names: Column) -> Column:
        route_string = F.array_join(F.concat(F.array(F.lit("")), names), ",")
        return F.regexp_replace(
            route_string, rf"(?s)\A{end_pattern}.+{end_pattern}\z", "$1$2"
        )

    def summarize_span(span: Column) -> Column:
        route_prefix = F.slice("names", 1, span.last_place)
        return span.withField("day", F.col("day")).withField(
            "ends", truncate_route(route_prefix)
        )

    parity_groups = _split_days_by_parity(bronze, ["names"]).withColumns(
        {
            "ends": truncate_route(F.col("names")),
            "spans": F.transform("spans", summarize_span),
        }
    )
    routes = (
        _select_route_parity(parity_groups)
        .groupBy("trainNumber")
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "ends", "spans"))).alias("days")
        )
        .withColumn("spans", F.flatten("days.spans"))
    )
    prior_days = F.filter("days", lambda day: day.day < F.col("last.day"))
    return (
        _explode_categories(routes)
        .withColumn("last", last_element("own"))
        .select(
            F.col("trainNumber").alias("train_id"),
            "train_category",
            "first.*",
            F.col("last.last_place").cast("int").alias("route_length"),
            F.substr(F.concat_ws("", prior_days.ends, "last.ends"), F.lit(2)).alias(
                "route_ends"
            ),
        )
    )


def _explode_categories(routes: DataFrame) -> DataFrame:
    """Explode to one row per category, with its spans (`own`) and first span's labels (`first`)."""
    category_spans = F.filter(
        "spans", lambda span: span.category.eqNullSafe(F.col("train_category"))
    )
    return (
        routes.withColumn(
            "train_category", F.explode(F.array_distinct("spans.category"))
        )
        .withColumn("own", category_spans)
        .withColumn("first", F.get("own.labels", 0))
    )


def _count_with_parity(upper_bound: Column, parity: Column | int) -> Column:
    """Count the odd (`parity` = 1) or even (`parity` = 0) integers in [1, `upper_bound`]."""
    return F.shiftright(upper_bound + parity, 1)


def _split_runs_by_day(
    bronze: DataFrame, array_columns: Sequence[str], repeats: DataFrame | None
) -> DataFrame:
    """Split each run into segments of consecutive events on the same `day`.

    Each segment holds slices of `times` and the station `array_columns`, from position `start`.
    """

    def to_day_index(time: Column) -> Column:
        return F.coalesce(
            period_index(time, SECONDS_PER_DAY * MICROS_PER_SECOND),
            F.lit(_MAX_DAY_SENTINEL),
        )

    def position_if_new_day(day: Column, position: Column) -> Column:
        return F.when(~day.eqNullSafe(F.get("days", position - 1)), position)

    def build_segment(start: Column, index: Column) -> Column:
        length = F.coalesce(F.get("starts", index + 1), F.array_size("days")) - start
        slices = (
            F.slice(name, start + 1, length).alias(name)
            for name in ("times", *array_columns)
        )
        return F.struct(
            F.get("days", start).alias("day"), start.alias("start"), *slices
        )

    labels = F.struct(
        F.col("operatorUICCode").alias("operator_id"),
        F.col("operatorShortCode").alias("operator_code"),
        F.col("timetableType").alias("timetable_type"),
    )
    runs = collapse_duplicates(
        bronze,
        "route_sk",
        F.col("trainCategory").alias("category"),
        labels.alias("labels"),
        F.transform("timeTableRows.scheduledTime", required_micros).alias("times"),
        *(
            F.col("timeTableRows")[_STATION_ARRAY_FIELDS[name]].alias(name)
            for name in array_columns
        ),
        repeats=repeats,
    )
    base_columns = [
        name for name in runs.columns if name not in ("times", *array_columns)
    ]
    return (
        runs.withColumn("days", F.transform("times", to_day_index))
        .withColumn("starts", F.array_compact(F.transform("days", position_if_new_day)))
        .select(*base_columns, F.inline_outer(F.transform("starts", build_segment)))
        .filter(all_not_null("day"))
    )


def _group_by_train_day(
    bronze: DataFrame, array_columns: Sequence[str], repeats: DataFrame | None
) -> DataFrame:
    """Return one row per train and day, with its segments (`stretches`) and sorted `events`."""

    def build_segment_events(segment: Column, segment_index: Column) -> Column:
        def build_event(time: Column, offset: Column) -> Column:
            return F.struct(
                time.alias("time"),
                segment.route_order,
                (segment.start + offset).alias("event_pos"),
                segment_index.alias("stretch"),
                segment.copies,
                *(F.get(segment[name], offset).alias(name) for name in array_columns),
            )

        return F.transform(segment.times, build_event)

    # Sort the segments first so that their indexes break ties between versions of a run.
    sortable_segment = F.struct(
        nulls_last_key("route_sk").alias("route_order"),
        nulls_last_key("version", "departureDate", "operatorUICCode").alias(
            "version_order"
        ),
        F.col("copies").cast("int").alias("copies"),
        "start",
        "category",
        "labels",
        "times",
        *array_columns,
    )
    # Partial aggregation would not reduce the shuffle size, and would sort each task's whole input.
    return (
        _split_runs_by_day(bronze, array_columns, repeats)
        .repartition("trainNumber", "day")
        .groupBy("trainNumber", "day")
        .agg(F.sort_array(F.collect_list(sortable_segment)).alias("stretches"))
        .withColumn(
            "events",
            F.sort_array(F.flatten(F.transform("stretches", build_segment_events))),
        )
    )


def _split_days_by_parity(
    bronze: DataFrame,
    array_columns: Sequence[str] = tuple(_STATION_ARRAY_FIELDS),
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Return one row per train, day and parity, with station arrays and per-category `spans`."""

    def extract_event_field(field: str) -> Column:
        return F.transform("half", lambda index: F.get("events", index)[field])

    def get_category(segment_id: Column) -> Column:
        return F.get("stretches", segment_id).category

    def build_span(category: Column) -> Column:
        positions = F.transform(
            "sources",
            lambda segment_id, index: F.when(
                get_category(segment_id).eqNullSafe(category), index + 1
            ),
        )
        matching_ids = F.filter(
            segment_ids,
            lambda segment_id: get_category(segment_id).eqNullSafe(category),
        )
        return F.struct(
            category.alias("category"),
            F.get("stretches", F.get(matching_ids, 0)).labels.alias("labels"),
            F.array_max(positions).cast("long").alias("last_place"),
        )

    # Duplicates of an event are numbered consecutively.
    event_indexes = F.flatten(
        F.transform(
            "events.copies", lambda copies, index: F.array_repeat(index, copies)
        )
    )
    segment_ids = F.array_distinct("sources")
    return (
        _group_by_train_day(bronze, array_columns, repeats)
        .withColumn("odd", F.explode(F.lit([0, 1])))
        .withColumn(
            "half",
            F.filter(event_indexes, lambda _, position: position % 2 != F.col("odd")),
        )
        .withColumn("sources", extract_event_field("stretch"))
        .select(
            "trainNumber",
            "day",
            "odd",
            *(extract_event_field(name).alias(name) for name in array_columns),
            F.transform(
                F.array_distinct(F.transform(segment_ids, get_category)), build_span
            ).alias("spans"),
            F.array_size("half").alias("size"),
        )
    )


def _select_route_parity(parity_groups: DataFrame) -> DataFrame:
    """Keep each day's parity group that is odd-numbered counting from the train's first event."""
    prior_days_window = (
        Window.partitionBy("trainNumber")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    route_offset = _count_with_parity(F.col("before"), 1)
    spans = F.transform(
        "spans",
        lambda span: span.withField("last_place", span.last_place + route_offset),
    )
    return (
        parity_groups.withColumn(
            "before", F.zeroifnull(F.sum("size").over(prior_days_window))
        )
        .filter((F.col("before") + F.col("odd")) % 2 == 1)
        .withColumn("spans", spans)
    )


def _concat_daily_routes(daily_routes: DataFrame) -> DataFrame:
    sorted_days = F.sort_array(F.collect_list(F.struct("day", "ids", "names", "spans")))
    return (
        daily_routes.groupBy("trainNumber")
        .agg(sorted_days.alias("days"))
        .select(
            "trainNumber",
            F.flatten("days.ids").alias("stop_ids"),
            F.flatten("days.names").alias("stop_names"),
            F.flatten("days.spans").alias("spans"),
        )
    )
