"""Operational metrics: running times, margins, dwell times, headways and crew readiness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import all_not_null
from railtally.functions.events import select_event_fields, is_departure, is_late
from railtally.functions.times import epoch_seconds
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.quantiles import histogram, percentiles
from railtally.operators.runs import (
    get_current_legs,
    current_runs,
    get_current_visits,
    explode_events,
)

TOLERANCE_SECONDS = 60
BUNCHING_SECONDS = 120

_TIME_FIELDS = ("scheduledTime", "actualTime")


def _with_durations(event_pairs: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Add the `planned` and `actual` durations in seconds between two event struct columns."""

    def compute_duration(field: str) -> Column:
        return epoch_seconds(f"{end_col}.{field}") - epoch_seconds(
            f"{start_col}.{field}"
        )

    return with_columns_no_pushdown(
        event_pairs,
        planned=compute_duration("scheduledTime"),
        actual=compute_duration("actualTime"),
    )


def compute_running_times(runs: DataFrame) -> DataFrame:
    """Compare actual and scheduled running times between adjacent stations, by direction."""
    time_loss = F.col("actual") - F.col("planned")
    return (
        _with_durations(get_current_legs(runs, _TIME_FIELDS), "departure", "arrival")
        .groupBy("from_station", "to_station")
        .agg(
            F.count("*").alias("legs"),
            F.count(time_loss).alias("measured"),
            F.avg(F.when(all_not_null(time_loss), F.col("planned"))).alias(
                "mean_scheduled_seconds"
            ),
            F.avg(time_loss).alias("mean_loss_seconds"),
            F.max(time_loss).alias("max_loss_seconds"),
            F.count_if(time_loss > TOLERANCE_SECONDS).alias("slow_legs"),
        )
    )


def recommend_margins(runs: DataFrame, target_percentile: int = 90) -> DataFrame:
    """Compute the minimum running time adjustment that covers `target_percentile` percent of legs.

    Returns one row per segment, direction and train category. A negative value indicates slack.
    """
    group_cols = ["from_station", "to_station", "trainCategory"]
    legs = _with_durations(
        get_current_legs(runs, _TIME_FIELDS, ["trainCategory"]), "departure", "arrival"
    )
    time_losses = legs.withColumn("loss", F.col("actual") - F.col("planned")).filter(
        all_not_null("loss")
    )
    return percentiles(
        histogram(time_losses, group_cols, "loss"), group_cols, {50, target_percentile}
    ).select(
        *group_cols,
        F.col("size").alias("measured"),
        F.col("p50").alias("median_loss_seconds"),
        F.col(f"p{target_percentile}").alias("advised_change_seconds"),
    )


def compute_dwell_overruns(runs: DataFrame) -> DataFrame:
    """Compare planned and actual dwell times per station and train category."""
    visits = get_current_visits(runs, _TIME_FIELDS, ["trainCategory"])
    excess_dwell = F.col("actual") - F.col("planned")
    overrun = F.when(excess_dwell > TOLERANCE_SECONDS, excess_dwell)
    return (
        _with_durations(visits, "arrival", "departure")
        .filter(all_not_null(excess_dwell))
        .groupBy("stationShortCode", "trainCategory")
        .agg(
            F.count("*").alias("visits"),
            F.avg("planned").alias("mean_planned_seconds"),
            F.avg("actual").alias("mean_actual_seconds"),
            F.count(overrun).alias("overruns"),
            F.zeroifnull(F.sum(overrun)).alias("overrun_seconds"),
        )
    )


def compute_headways(runs: DataFrame) -> DataFrame:
    """Compute headways between consecutive actual departures per commuter line, segment and day.

    Expected wait assumes passengers arrive at random. Departures are pre-aggregated by second, so
    even the busiest line's window partition is limited to about one row per second of the day.
    """
    group_cols = ["commuterLineID", "from_station", "to_station", "departureDate"]
    legs = get_current_legs(
        runs, ["commercialStop", "actualTime"], ["commuterLineID"]
    ).filter((F.col("commuterLineID") != "") & F.col("departure.commercialStop"))
    departure_time = F.col("left_at")
    train_count = F.col("trains")
    headway = F.col("gap")
    departure_window = Window.partitionBy(*group_cols).orderBy(departure_time)
    return (
        with_columns_no_pushdown(legs, left_at=epoch_seconds("departure.actualTime"))
        .filter(all_not_null(departure_time))
        .groupBy(*group_cols, departure_time)
        .agg(F.count("*").alias("trains"))
        .withColumn(
            "gap", departure_time - F.lag(departure_time).over(departure_window)
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(train_count).alias("departures"),
            F.try_divide(F.zeroifnull(F.sum(headway)), F.sum(train_count) - 1).alias(
                "mean_gap_seconds"
            ),
            F.zeroifnull(F.max(headway)).alias("max_gap_seconds"),
            (F.count_if(headway < BUNCHING_SECONDS) + F.sum(train_count - 1)).alias(
                "bunched"
            ),
            F.try_divide(F.sum(F.pow(headway, 2)), 2 * F.sum(headway)).alias(
                "expected_wait_seconds"
            ),
        )
        .filter(F.col("departures") >= 2)
    )


def summarize_crew_readiness(runs: DataFrame) -> DataFrame:
    """Summarize crew readiness lead times and late departures by operator and reporting source."""
    ready_events = F.filter(
        select_event_fields(
            "type", "scheduledTime", "differenceInMinutes", "trainReady"
        ),
        lambda event: is_departure(event["type"]) & event.trainReady.accepted,
    )
    departures = with_columns_no_pushdown(
        explode_events(current_runs(runs, ready_events.alias("events"))),
        lead=epoch_seconds("scheduledTime") - epoch_seconds("trainReady.timestamp"),
    )
    lead_time = F.col("lead")
    return (
        departures.filter(all_not_null(lead_time))
        .groupBy("operatorUICCode", F.col("trainReady.source").alias("ready_source"))
        .agg(
            F.count("*").alias("departures"),
            F.avg(lead_time).alias("mean_lead_seconds"),
            F.count_if(lead_time < 0).alias("ready_late"),
            F.count_if(is_late()).alias("left_late"),
            F.count_if(is_late() & (lead_time >= 0)).alias("left_late_though_ready"),
        )
    )
