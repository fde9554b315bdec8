"""Interval overlap counts, computed with a sweep-line algorithm to avoid a self-join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import is_true
from railtally.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_ntz_from_seconds,
    epoch_seconds,
    period_index,
    utc_date,
)
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.ordered import min_after, sum_before, with_running
from railtally.operators.runs import current_runs, get_current_visits
from railtally.sources.scratch import materialize


def count_track_conflicts(runs: DataFrame) -> DataFrame:
    """Count total and overlapping visits per station track and UTC day.

    A visit occupies its track over the half-open interval [actual arrival, actual departure). It
    conflicts with every visit in progress when it starts, so each pair is counted once.
    """
    track_key = ["stationShortCode", "commercialTrack"]
    visits = with_columns_no_pushdown(
        get_current_visits(runs, ["commercialTrack", "actualTime"]),
        commercialTrack=F.col("arrival.commercialTrack"),
        begins=epoch_seconds("arrival.actualTime"),
        ends=epoch_seconds("departure.actualTime"),
    ).filter((F.col("commercialTrack") != "") & (F.col("begins") < F.col("ends")))

    endpoints = F.array(
        F.struct(F.col("begins").alias("second"), F.lit(True).alias("arriving")),
        F.struct(F.col("ends").alias("second"), F.lit(False).alias("arriving")),
    )
    is_arriving = F.col("arriving")
    arrivals = F.col("arrivals")
    departures = F.col("departures")
    counts_per_second = materialize(
        visits.select(*track_key, "ends", F.inline(endpoints))
        .groupBy(*track_key, "second")
        .agg(
            F.count_if(is_arriving).alias("arrivals"),
            F.count_if(~is_arriving).alias("departures"),
            F.max(F.when(is_arriving, F.col("ends"))).alias("held_until"),
        )
    )
    timeline = with_running(
        counts_per_second,
        track_key,
        ["second"],
        period_index("second", SECONDS_PER_DAY),
        open_before=sum_before(arrivals - departures),
        next_arrival=min_after(F.when(arrivals > 0, F.col("second"))),
    )

    active_visits = F.col("open_before") - departures
    has_conflict = (active_visits + arrivals > 1) | is_true(
        F.col("next_arrival") < F.col("held_until")
    )
    simultaneous_pairs = F.shiftright(arrivals * (arrivals - 1), 1)
    return (
        timeline.filter(arrivals > 0)
        .groupBy(*track_key, utc_date("second").alias("day"))
        .agg(
            F.sum(arrivals).alias("visits"),
            F.sum(F.when(has_conflict, arrivals).otherwise(0)).alias(
                "conflicted_visits"
            ),
            F.sum(arrivals * active_visits + simultaneous_pairs).alias(
                "conflict_pairs"
            ),
        )
    )


def count_active_trains(runs: DataFrame) -> DataFrame:
    """Count active runs and peak concurrent runs for each UTC hour with traffic.

    A run is active from its first actual time (inclusive) to its last (exclusive). Each hour is
    seeded with the runs carried over, so it is an independent partition of at most 3,600 seconds.
    """
    actual_times = current_runs(runs, F.col("timeTableRows.actualTime").alias("times"))
    intervals = with_columns_no_pushdown(
        actual_times.select(
            F.transform("times", lambda time_str: epoch_seconds(time_str)).alias(
                "times"
            )
        ),
        begins=F.array_min("times"),
        ends=F.array_max("times"),
    ).filter(F.col("begins") < F.col("ends"))

    def make_delta(delta: int, first: Column, last: Column) -> Column:
        """Build a struct adding `delta` to the active count hourly from `first` through `last`."""
        return F.struct(
            F.lit(delta).alias("step"), first.alias("first"), last.alias("last")
        )

    start_time = F.col("begins")
    end_time = F.col("ends")
    next_hour = (period_index(start_time, SECONDS_PER_HOUR) + 1) * SECONDS_PER_HOUR
    last_hour = period_index(end_time - 1, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    deltas = F.array(
        make_delta(1, start_time, start_time),
        make_delta(1, next_hour, last_hour),
        F.when(
            end_time < last_hour + SECONDS_PER_HOUR, make_delta(-1, end_time, end_time)
        ),
    )
    delta, second = F.col("step"), F.col("second")
    timeline = (
        intervals.select(F.inline(deltas))
        .filter(F.col("first") <= F.col("last"))
        .groupBy("first", "last")
        .agg(F.sum(delta).alias("net"), F.count_if(delta > 0).alias("entering"))
        .withColumn(
            "second", F.explode(F.sequence("first", "last", F.lit(SECONDS_PER_HOUR)))
        )
        .withColumn("hour", period_index(second, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)
        .withColumn(
            "moving", F.sum("net").over(Window.partitionBy("hour").orderBy(second))
        )
    )
    hourly_stats = timeline.groupBy("hour").agg(
        F.sum("entering").alias("active_runs"),
        F.max("moving").alias("peak_runs"),
        timestamp_ntz_from_seconds(F.max_by(second, F.struct("moving", -second))).alias(
            "peak_at"
        ),
    )
    return hourly_stats.select(
        timestamp_ntz_from_seconds("hour").alias("hour_start"),
        *hourly_stats.columns[1:]
    )
