"""Time-dependent journey analysis: transfers between trains and earliest arrival times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, all_not_null
from railtally.functions.events import (
    ARRIVAL,
    COMMUTER,
    DEPARTURE,
    LONG_DISTANCE,
    is_passenger_train,
    is_arrival,
    is_departure,
    select_indexed_events,
    select_passenger_events,
)
from railtally.functions.keys import RUN_KEY
from railtally.functions.times import (
    SECONDS_PER_DAY,
    parse_date,
    timestamp_ntz_from_seconds,
    epoch_seconds,
    utc_date,
)
from railtally.models.corridor import DEFAULT_CORRIDOR
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.joins import broadcast_if_small, join_asof_forward
from railtally.operators.runs import current_runs, explode_events
from railtally.sources.scratch import materialize

MIN_TRANSFER_SECONDS = 180
MAX_WAIT_SECONDS = 3_600

_STATION_COL = "stationShortCode"


def find_commuter_connections(runs: DataFrame) -> DataFrame:
    """Find the planned commuter connection for each long-distance arrival, and its outcome.

    The connection is the first scheduled commuter departure between the minimum transfer time and
    the maximum wait. The `outcome` is `cancelled`, `unknown`, `missed` or `made`.
    """
    category = F.col("trainCategory")
    target_type = F.when(category == LONG_DISTANCE, ARRIVAL).when(
        category == COMMUTER, DEPARTURE
    )
    fields = [
        _STATION_COL,
        "type",
        "commercialStop",
        "cancelled",
        "scheduledTime",
        "actualTime",
    ]
    transfer_events = F.filter(
        select_indexed_events(*fields),
        lambda event: event.commercialStop & (event["type"] == target_type),
    )
    events = with_columns_no_pushdown(
        current_runs(runs, transfer_events.alias("events")).select(
            *RUN_KEY, F.inline("events")
        ),
        scheduled=epoch_seconds("scheduledTime"),
        actual=epoch_seconds("actualTime"),
    ).filter(all_not_null(_STATION_COL, "scheduled"))

    arrivals = events.filter(is_arrival()).withColumn(
        "ready_at", F.col("scheduled") + MIN_TRANSFER_SECONDS
    )
    departures = events.filter(is_departure()).select(
        _STATION_COL,
        F.col("scheduled").alias("offered_at"),
        F.struct(*RUN_KEY, "event_pos", "actual", "cancelled").alias("offer"),
    )
    actual_seconds = F.col("offer.actual") - F.col("actual")
    outcome = (
        F.when(F.col("cancelled") | F.col("offer.cancelled"), "cancelled")
        .when(actual_seconds.isNull(), "unknown")
        .when(actual_seconds < MIN_TRANSFER_SECONDS, "missed")
        .otherwise("made")
    )
    tolerance_seconds = MAX_WAIT_SECONDS - MIN_TRANSFER_SECONDS
    return join_asof_forward(
        arrivals, departures, _STATION_COL, tolerance_seconds
    ).select(
        *RUN_KEY,
        "event_pos",
        _STATION_COL,
        F.col("offer.trainNumber").alias("connecting_train"),
        (F.col("offered_at") - F.col("scheduled")).alias("planned_seconds"),
        actual_seconds.alias("actual_seconds"),
        outcome.alias("outcome"),
    )


def find_earliest_arrivals(
    runs: DataFrame, origin: str = DEFAULT_CORRIDOR.origin
) -> DataFrame:
    """Find the earliest arrival at all other stations, starting at `origin` at 00:00 UTC each day.

    All days are searched together, adding one ride per iteration until no arrival within 24 hours
    improves (based on Delling, Pajor and Werneck, 2012). Each iteration reads every event once and
    never joins departures to arrivals.
    """
    events = materialize(_passenger_events_by_day(runs))
    days = runs.filter(all_not_null(*RUN_KEY)).select("departureDate").distinct()
    day = parse_date("departureDate")
    # Boarding the first train needs no transfer time, so subtract it from the start time.
    start_time = F.unix_date(day).cast("long") * SECONDS_PER_DAY - MIN_TRANSFER_SECONDS
    best_arrivals = materialize(
        days.filter(all_not_null(day)).select(
            day.alias("day"),
            F.lit(origin).alias(_STATION_COL),
            start_time.alias("reached"),
            F.lit(True).alias("improved"),
        )
    )
    while not best_arrivals.filter("improved").isEmpty():
        improvements = _relax_arrivals(events, best_arrivals).withColumn(
            "improved", F.lit(True)
        )
        best_arrivals = materialize(
            best_arrivals.withColumn("improved", F.lit(False))
            .unionByName(improvements)
            .groupBy("day", _STATION_COL)
            .agg(
                F.min("reached").alias("reached"),
                F.bool_or("improved").alias("improved"),
            )
        )
    return best_arrivals.filter(F.col(_STATION_COL) != origin).select(
        "day", _STATION_COL, timestamp_ntz_from_seconds("reached").alias("arrives_at")
    )


def _passenger_events_by_day(runs: DataFrame) -> DataFrame:
    """Return passenger events with a scheduled time. Midnight arrivals belong to the prior day."""
    passenger_events = F.when(
        is_passenger_train(), select_passenger_events("scheduledTime")
    )
    events = with_columns_no_pushdown(
        explode_events(current_runs(runs, passenger_events.alias("events"))),
        time=epoch_seconds("scheduledTime"),
    )
    return events.filter(all_not_null("time")).select(
        *RUN_KEY,
        "event_pos",
        utc_date(F.col("time") - is_arrival().cast("int")).alias("day"),
        _STATION_COL,
        is_departure().alias("departs"),
        "time",
    )


def _relax_arrivals(events: DataFrame, best_arrivals: DataFrame) -> DataFrame:
    """Find arrivals earlier than `best_arrivals`, boarding at stations improved last iteration."""
    time = F.col("time")
    reached = F.col("reached")
    departs = F.col("departs")
    can_board = F.col("improved") & (time >= reached + MIN_TRANSFER_SECONDS)
    would_improve = ~is_true(time >= reached)
    run_window = Window.partitionBy(*RUN_KEY, "day").orderBy("event_pos")
    return (
        events.join(broadcast_if_small(best_arrivals), ["day", _STATION_COL], "left")
        .filter(F.when(departs, can_board).otherwise(would_improve))
        .withColumn("boarded", F.min(F.when(departs, time)).over(run_window))
        .filter(~departs & (F.col("boarded") < time))
        .select("day", _STATION_COL, time.alias("reached"))
    )
