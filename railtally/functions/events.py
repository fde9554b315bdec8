"""Column expressions for a run's event array and for individual events."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.columns import (
    ColumnOrName,
    as_column,
    is_true,
    last_element,
    array_size_or_zero,
    all_not_null,
)

# Values that the feed uses for event types and passenger train categories.
ARRIVAL = "ARRIVAL"
DEPARTURE = "DEPARTURE"
LONG_DISTANCE = "Long-distance"
COMMUTER = "Commuter"

PUNCTUAL_MINUTES = 5


def _field_arrays(fields: Sequence[str]) -> list[Column]:
    return [F.col(f"timeTableRows.{field}").alias(field) for field in fields]


def select_event_fields(*fields: str) -> Column:
    """Return a run's `events` array with only the given fields.

    Spark reads every field of an exploded array of structs. Zipping the required fields first
    lets it prune the others from the Parquet scan and keeps them out of any shuffle.
    """
    return F.arrays_zip(*_field_arrays(fields)).alias("events")


def select_indexed_events(*fields: str) -> Column:
    """Like `select_event_fields`, but add `event_pos` to preserve positions after filtering."""
    count = array_size_or_zero(f"timeTableRows.{fields[0]}")
    positions = F.slice(F.sequence(F.lit(0), count), 1, count)
    return F.arrays_zip(*_field_arrays(fields), positions.alias("event_pos")).alias(
        "events"
    )


def is_arrival(kind: ColumnOrName = "type") -> Column:
    return as_column(kind) == ARRIVAL


def is_departure(kind: ColumnOrName = "type") -> Column:
    return as_column(kind) == DEPARTURE


def is_late(delay: ColumnOrName = "differenceInMinutes") -> Column:
    return as_column(delay) > PUNCTUAL_MINUTES


def is_punctual(delay: ColumnOrName = "differenceInMinutes") -> Column:
    return as_column(delay) <= PUNCTUAL_MINUTES


def is_passenger_train() -> Column:
    return F.col("trainCategory").isin(LONG_DISTANCE, COMMUTER)


def select_passenger_events(*fields: str) -> Column:
    """Return the `events` where passengers can board or alight, with station, type and `fields`."""
    flags = ("commercialStop", "cancelled")

    def is_passenger_event(event: Column) -> Column:
        return (
            event.commercialStop
            & event["type"].isin(ARRIVAL, DEPARTURE)
            & all_not_null(event.stationShortCode)
            & ~is_true(event.cancelled)
        )

    events = F.filter(
        select_event_fields("stationShortCode", "type", *fields, *flags),
        is_passenger_event,
    )
    return F.transform(events, lambda event: event.dropFields(*flags)).alias("events")


def final_delay() -> Column:
    """Return the delay of a run's last event as `final_delay`, or null if it is not an arrival."""
    ends_with_arrival = is_arrival(last_element("timeTableRows.type"))
    return F.when(
        ends_with_arrival, last_element("timeTableRows.differenceInMinutes")
    ).alias("final_delay")


def visited_stations() -> Column:
    """Return a `stations` array of a run's origin and each arrival station, terminus included."""
    visits = F.filter(
        select_event_fields("stationShortCode", "type"),
        lambda event, position: (position == 0) | is_arrival(event["type"]),
    )
    return visits["stationShortCode"].alias("stations")


def run_causes() -> Column:
    """Flatten the causes of all events in a run into one array."""
    return F.flatten(F.array_compact("timeTableRows.causes"))
