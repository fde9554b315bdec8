"""Interpolation of missing delays and accuracy metrics for live estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, all_not_null
from railtally.functions.events import select_event_fields
from railtally.functions.keys import RUN_KEY, report_sort_key
from railtally.functions.times import minutes, seconds_between
from railtally.operators.joins import join_skew_aware
from railtally.operators.runs import current_runs

HORIZON_MINUTES = (5, 15, 30)


def interpolate_delays(runs: DataFrame) -> DataFrame:
    """Impute each missing delay from the nearest measured events in the same run.

    Interior gaps are linearly interpolated by array position; leading and trailing gaps are
    backward- and forward-filled. Cancelled events are not imputed. Gaps are detected within each
    run's event array.
    """

    def make_point(position: Column, delay: Column) -> Column:
        return F.struct(position.alias("position"), delay.cast("long").alias("delay"))

    points = F.transform(
        "events.differenceInMinutes", lambda delay, index: make_point(index, delay)
    )
    measured_points = F.filter(points, lambda point: all_not_null(point.delay))
    start_sentinel = make_point(F.lit(-1), F.lit(None))
    end_sentinel = make_point(F.size("events"), F.lit(None))
    gaps = F.arrays_zip(
        F.concat(F.array(start_sentinel), "measured").alias("earlier"),
        F.concat("measured", F.array(end_sentinel)).alias("later"),
    )
    prev_point = F.col("earlier")
    next_point = F.col("later")
    gap_width = next_point.position - prev_point.position
    distance = F.col("offset") + 1
    interpolated = prev_point.delay + (next_point.delay - prev_point.delay) * (
        distance / gap_width
    )
    fill_method = (
        F.when(all_not_null(interpolated), "between")
        .when(all_not_null(prev_point.delay), "earlier")
        .when(all_not_null(next_point.delay), "later")
        .otherwise("none")
    )
    unmeasured_events = F.posexplode(
        F.slice("events", prev_point.position + 2, gap_width - 1)
    )
    return (
        current_runs(
            runs,
            select_event_fields("stationShortCode", "cancelled", "differenceInMinutes"),
        )
        .withColumn("measured", measured_points)
        .select(*RUN_KEY, "events", F.inline(gaps))
        .filter(gap_width > 1)
        .select(
            *RUN_KEY, prev_point, next_point, unmeasured_events.alias("offset", "event")
        )
        .filter(~is_true("event.cancelled"))
        .select(
            *RUN_KEY,
            (prev_point.position + distance).alias("event_pos"),
            "event.stationShortCode",
            F.coalesce(interpolated, prev_point.delay, next_point.delay).alias(
                "filled_delay"
            ),
            fill_method.alias("basis"),
        )
    )


def compute_estimate_accuracy(reports: DataFrame) -> DataFrame:
    """Compute live estimate errors in seconds, grouped by source and forecast horizon.

    The ground truth for an event is its most recently reported non-null actual time.
    """
    event_key = [*RUN_KEY, "event_pos"]
    valid_reports = reports.filter(all_not_null(*event_key))
    actuals = (
        valid_reports.filter(all_not_null("actualTime"))
        .groupBy(*event_key)
        .agg(F.max_by("actualTime", report_sort_key()).alias("true_time"))
    )
    estimates = (
        valid_reports.filter(all_not_null("liveEstimateTime"))
        .select(
            "report_id", *event_key, "received_at", "liveEstimateTime", "estimateSource"
        )
        .distinct()
    )
    lead_time = F.col("true_time") - F.col("received_at")
    horizon = F.coalesce(
        *(
            F.when(lead_time < minutes(limit), f"under_{limit}")
            for limit in HORIZON_MINUTES
        ),
        F.lit(f"{HORIZON_MINUTES[-1]}_plus"),
    )
    error = seconds_between("true_time", "liveEstimateTime")
    return (
        join_skew_aware(estimates, actuals, event_key)
        .filter(F.col("received_at") < F.col("true_time"))
        .groupBy("estimateSource", horizon.alias("horizon"))
        .agg(
            F.count("*").alias("estimates"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_absolute_error"),
            F.count_if(F.abs(error) <= 60).alias("within_minute"),
        )
    )
