"""Trace knock-on delays back through earlier legs and preceding trains.

A late leg inherits its delay from the run's previous leg if that was also late and arrived earlier.
Otherwise it inherits it from the latest late leg of another run on the same line section within
`MAX_HEADWAY_MICROS`. A leg with neither is the root of a delay chain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, all_not_null
from railtally.functions.events import is_late
from railtally.functions.keys import RUN_KEY
from railtally.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    period_index,
)
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.graph import with_roots
from railtally.operators.runs import get_current_legs
from railtally.sources.scratch import materialize

MAX_HEADWAY_MICROS = 15 * 60 * MICROS_PER_SECOND

_HOUR_MICROS = SECONDS_PER_HOUR * MICROS_PER_SECOND
_LINE_KEYS = ("from_station", "to_station")


def find_delay_chains(runs: DataFrame) -> DataFrame:
    """Return the root leg of each delay chain, with the chain's `legs`, `runs` and `depth`.

    A run's consecutive late legs form one node (`spell`), so only edges between runs are traversed.
    """
    legs = materialize(_get_late_legs(runs))
    preceding_leg = F.when(F.col("last.run") != F.col("run"), F.col("last")).otherwise(
        F.col("last_other")
    )
    cause = F.col("cause")
    nodes = (
        legs.filter(F.col("place") == 0)
        .join(_find_preceding_legs(legs), [*_LINE_KEYS, "arrived"], "left")
        .withColumn(
            "cause",
            F.when(
                F.col("arrived") - preceding_leg.arrived <= MAX_HEADWAY_MICROS,
                preceding_leg,
            ),
        )
        .select(
            F.struct("run", "spell").alias("node"),
            F.when(all_not_null(cause), F.struct("cause.run", "cause.spell")).alias(
                "parent"
            ),
            (cause.place + 1).alias("steps"),
            "length",
            "to_station",
        )
    )
    return (
        with_roots(materialize(nodes))
        .groupBy("root")
        .agg(
            F.max(F.when(F.col("parent").isNull(), F.col("to_station"))).alias(
                "stationShortCode"
            ),
            F.sum("length").alias("legs"),
            F.count_distinct("node.run").alias("runs"),
            F.max(F.col("depth") + F.col("length") - 1).cast("int").alias("depth"),
        )
        .select(
            "root.run.*",
            F.col("root.spell").alias("event_pos"),
            "stationShortCode",
            "legs",
            "runs",
            "depth",
        )
    )


def _get_late_legs(runs: DataFrame) -> DataFrame:
    """Return late legs, each assigned to a sequence of consecutive late legs in its run.

    `spell` identifies the sequence by the position of its first arrival, `length` is its leg count,
    and `place` is the leg's zero-based index within it.
    """
    legs = get_current_legs(runs, ["differenceInMinutes", "actualTime"])
    late_legs = with_columns_no_pushdown(
        legs.filter(is_late("arrival.differenceInMinutes")),
        arrived=epoch_micros("arrival.actualTime"),
    ).filter(all_not_null("arrived"))

    position = F.col("event_pos")
    arrived = F.col("arrived")
    run_window = Window.partitionBy(*RUN_KEY).orderBy(position)
    follows_late_leg = (F.lag(position).over(run_window) == position - 2) & (
        F.lag(arrived).over(run_window) < arrived
    )
    spell_window = Window.partitionBy(*RUN_KEY, "spell")
    return (
        late_legs.withColumn(
            "opens_at", F.when(~is_true(follows_late_leg), position + 1)
        )
        .withColumn("spell", F.max("opens_at").over(run_window))
        .select(
            *_LINE_KEYS,
            arrived,
            F.struct(*RUN_KEY).alias("run"),
            "spell",
            (F.row_number().over(spell_window.orderBy(position)) - 1).alias("place"),
            F.count("*").over(spell_window).alias("length"),
        )
    )


def _find_preceding_legs(legs: DataFrame) -> DataFrame:
    """Find the preceding legs for each line section and arrival time.

    `last` is the latest earlier leg and `last_other` is the latest from a different run, so at
    least one belongs to a run other than that of the leg being matched. Only the first two runs
    per arrival time are kept. The window is partitioned into hourly buckets, each overlapping the
    end of the previous hour, to keep partitions small on busy lines.
    """
    arrival_keys = [*_LINE_KEYS, "arrived"]
    arrived = F.col("arrived")
    first_leg = F.col("first")

    def get_leg_at_rank(rank: int) -> Column:
        return F.min(
            F.when(F.col("rank") == rank, F.struct("run", "spell", "place", arrived))
        )

    arrival_hour = period_index(arrived, _HOUR_MICROS)
    hour_buckets = F.sequence(
        arrival_hour, period_index(arrived + MAX_HEADWAY_MICROS, _HOUR_MICROS)
    )
    hour_window = Window.partitionBy(*_LINE_KEYS, "hour").orderBy(arrived)
    preceding_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    other_run_leg = F.coalesce(
        "second", F.when(F.col("last.run") != first_leg.run, F.col("last"))
    )
    return (
        legs.withColumn(
            "rank",
            F.dense_rank().over(Window.partitionBy(*arrival_keys).orderBy("run")),
        )
        .filter(F.col("rank") <= 2)
        .groupBy(*arrival_keys)
        .agg(get_leg_at_rank(1).alias("first"), get_leg_at_rank(2).alias("second"))
        .withColumn("hour", F.explode(hour_buckets))
        .withColumn("last", F.lag(first_leg).over(hour_window))
        .withColumn(
            "last_other", F.last(other_run_leg, ignorenulls=True).over(preceding_window)
        )
        .filter((F.col("hour") == arrival_hour) & all_not_null("last"))
        .select(*arrival_keys, "last", "last_other")
    )
