"""Corridor analytics: per-run endpoint delays, delay buildup by station, and recorded causes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, last_element, all_not_null
from railtally.functions.events import (
    ARRIVAL,
    DEPARTURE,
    select_event_fields,
    is_arrival,
    is_late,
)
from railtally.functions.keys import RUN_KEY
from railtally.functions.times import epoch_seconds
from railtally.models.corridor import DEFAULT_CORRIDOR, Corridor, corridor_stops
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.runs import current_runs


def _extract_trips(
    runs: DataFrame, corridor: Corridor, *extra_fields: str
) -> DataFrame:
    """Return current runs of the corridor's category that traverse it, including through trains.

    `events` is sliced from the first departure at the origin through the next arrival at the
    destination.
    """

    def find_event_position(event_type: str, station: str) -> Column:
        matches = F.transform(
            "events",
            lambda e: (e["type"] == event_type) & (e.stationShortCode == station),
        )
        return F.nullifzero(F.array_position(matches, True)).cast("int")

    is_candidate = (F.col("trainCategory") == corridor.category) & F.array_contains(
        "timeTableRows.stationShortCode", corridor.origin
    )
    events = select_event_fields(
        "stationShortCode", "type", "differenceInMinutes", *extra_fields
    )
    events_from_origin = F.slice(
        "events",
        find_event_position(DEPARTURE, corridor.origin),
        F.array_size("events"),
    )
    candidates = current_runs(
        runs, "cancelled", F.when(is_candidate, events).alias("events")
    )
    return with_columns_no_pushdown(
        candidates.filter(all_not_null("events")).withColumn(
            "events", events_from_origin
        ),
        events=F.slice("events", 1, find_event_position(ARRIVAL, corridor.destination)),
    ).filter(all_not_null("events"))


def compute_trip_delays(
    runs: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Compute each run's departure delay at the origin and arrival delay at the destination.

    Unlike the gold table, this preserves negative and null delays and keeps a run that spans
    midnight in one row.
    """
    departure = F.get("events", 0)
    arrival = last_element("events")
    return _extract_trips(runs, corridor, "cancelled").select(
        *RUN_KEY,
        departure.differenceInMinutes.alias("departure_delay"),
        arrival.differenceInMinutes.alias("arrival_delay"),
        (arrival.differenceInMinutes - departure.differenceInMinutes).alias(
            "delay_change"
        ),
        is_true(F.col("cancelled") | departure.cancelled | arrival.cancelled).alias(
            "cancelled"
        ),
    )


def compute_delay_buildup(
    runs: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Aggregate arrival delay and delay accumulated since the origin for each corridor station.

    When sorted by `mean_seconds_from_origin`, a jump in `mean_delay_gained` identifies the segment
    where delay builds up.
    """
    delay = F.col("differenceInMinutes")
    departure = F.col("departure")
    seconds_from_origin = epoch_seconds("scheduledTime") - epoch_seconds(
        departure.scheduledTime
    )
    return (
        _extract_trips(runs, corridor, "scheduledTime")
        .select(F.get("events", 0).alias("departure"), F.inline("events"))
        .filter(is_arrival() & all_not_null("stationShortCode"))
        .groupBy("stationShortCode")
        .agg(
            F.avg(seconds_from_origin).alias("mean_seconds_from_origin"),
            F.count("*").alias("arrivals"),
            F.count(delay).alias("measured"),
            F.count_if(is_late()).alias("late"),
            F.avg(delay).alias("mean_delay"),
            F.avg(delay - departure.differenceInMinutes).alias("mean_delay_gained"),
        )
    )


def summarize_recorded_causes(
    stops: DataFrame, trains: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Aggregate the silver tables by station and cause category for the gold table's trains.

    Each stop is counted once per category, using the greater of its arrival and departure delays.
    """
    category = F.explode(F.array_distinct("lateness_causes.categoryCode"))
    delay = F.greatest("arrival_lateness", "departure_lateness")
    return (
        corridor_stops(stops.withColumn("categoryCode", category), trains, corridor)
        .groupBy("station_name", "categoryCode")
        .agg(
            F.count("*").alias("stops"),
            F.count_distinct("train_id").alias("trains"),
            F.avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
