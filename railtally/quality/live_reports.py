"""Completeness and accuracy metrics for live stop reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, all_not_null
from railtally.functions.events import select_event_fields
from railtally.functions.keys import RUN_KEY, report_sort_key
from railtally.functions.times import (
    timestamp_ntz_from_seconds,
    epoch_seconds,
    seconds_between,
)
from railtally.operators.frames import union_all
from railtally.operators.runs import current_runs

_SHARED_FIELDS = ("stationShortCode", "type", "differenceInMinutes")


def reconcile_with_final_runs(reports: DataFrame, final_runs: DataFrame) -> DataFrame:
    """For each run in either input, compare its latest reported actual times to its final version.

    A stopping event with a parseable actual time is `expected`. It is `matched` if the latest
    report for its position has the same station and type; any other latest report is `stray`.
    Times are compared in whole seconds.

    Both inputs are unioned and aggregated by run and position, so duplicate reports are reduced
    before the shuffle and there is no join to cause fan-out or skew.
    """
    final_time = timestamp_ntz_from_seconds(epoch_seconds("event.actualTime"))
    final_event = F.struct(
        *(f"event.{name}" for name in _SHARED_FIELDS), final_time.alias("actualTime")
    )
    final_events = (
        current_runs(
            final_runs,
            select_event_fields(*_SHARED_FIELDS, "actualTime", "trainStopping"),
        )
        .select(*RUN_KEY, F.posexplode_outer("events").alias("event_pos", "event"))
        .withColumn(
            "final",
            F.when(
                F.col("event.trainStopping") & all_not_null(final_time), final_event
            ),
        )
        .select(*RUN_KEY, "event_pos", "final", F.lit(True).alias("has_final"))
    )
    live_events = reports.filter(
        all_not_null(*RUN_KEY, "event_pos", "actualTime")
    ).select(
        *RUN_KEY,
        "event_pos",
        F.struct(report_sort_key(), *_SHARED_FIELDS, "actualTime").alias("live"),
        F.lit(False).alias("has_final"),
    )

    live_event = F.col("live")
    final_event = F.col("final")
    is_match = is_true(
        (live_event.stationShortCode == final_event.stationShortCode)
        & (live_event["type"] == final_event["type"])
    )
    abs_error_seconds = F.when(
        is_match,
        F.abs(F.floor(seconds_between(final_event.actualTime, live_event.actualTime))),
    )
    has_same_delay = is_match & live_event.differenceInMinutes.eqNullSafe(
        final_event.differenceInMinutes
    )
    return (
        union_all([final_events, live_events])
        .groupBy(*RUN_KEY, "event_pos")
        .agg(*(F.max(name).alias(name) for name in ("has_final", "final", "live")))
        .groupBy(*RUN_KEY)
        .agg(
            F.max("has_final").alias("has_final"),
            F.count("final").alias("expected"),
            F.count_if(is_match).alias("matched"),
            F.count_if(all_not_null(live_event) & ~is_match).alias("stray"),
            F.count_if(abs_error_seconds == 0).alias("same_time"),
            F.count_if(has_same_delay).alias("same_delay"),
            F.avg(abs_error_seconds).alias("mean_absolute_error"),
        )
        .withColumn("completeness", F.try_divide("matched", "expected"))
    )
