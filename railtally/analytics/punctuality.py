"""Final-station punctuality by operator and by train over time, and cancellation metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, array_size_or_zero, all_not_null
from railtally.functions.events import (
    select_event_fields,
    final_delay,
    is_departure,
    is_late,
    is_punctual,
)
from railtally.functions.keys import run_month
from railtally.functions.times import parse_date, week_start
from railtally.operators.frames import union_all
from railtally.operators.ordered import stretches
from railtally.operators.runs import current_runs


def compute_operator_rollup(runs: DataFrame) -> DataFrame:
    """Roll up final-station punctuality by operator, category and month, with subtotals.

    `depth` is the number of grouping columns in use. The grand total (depth 0) is always included.
    """
    group_cols = ["operatorUICCode", "trainCategory", "month"]
    aggregations = {
        "runs": F.count("*"),
        "measured": F.count("final_delay"),
        "punctual": F.count_if(is_punctual("final_delay")),
        "minutes": F.sum("final_delay"),
    }
    monthly_stats = (
        current_runs(runs, "trainCategory", run_month().alias("month"), final_delay())
        .groupBy(*group_cols)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in aggregations]
    depth = len(group_cols) - F.bit_count(F.grouping_id())
    subtotals = monthly_stats.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    )
    grand_total = monthly_stats.agg(F.lit(0).alias("depth"), *totals)
    return union_all(
        [subtotals.agg(depth.alias("depth"), *totals), grand_total]
    ).select(
        "depth",
        *group_cols,
        "runs",
        "measured",
        "punctual",
        F.try_divide("punctual", "measured").alias("punctual_share"),
        F.try_divide("minutes", "measured").alias("mean_final_delay"),
    )


def rank_most_delayed_trains(runs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` trains by total minutes late at the final station, per week and category.

    Spark also applies the row number limit before the shuffle, so each window partition receives
    only the top rows from each task.
    """
    week = week_start(parse_date("departureDate")).alias("week_start")
    partition_cols = ["week_start", "trainCategory"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("late_minutes"), "trainNumber"
    )
    return (
        current_runs(runs, week, "trainCategory", final_delay())
        .filter(all_not_null("week_start", "final_delay"))
        .groupBy(*partition_cols, "trainNumber")
        .agg(
            F.count("*").alias("runs"),
            F.sum(F.greatest("final_delay", F.lit(0))).alias("late_minutes"),
            F.max("final_delay").alias("worst_delay"),
        )
        .filter(F.col("late_minutes") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            *partition_cols,
            "place",
            "trainNumber",
            "runs",
            "late_minutes",
            "worst_delay",
        )
    )


def compute_rolling_punctuality(runs: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day final delay metrics for each train and operating day."""

    def rolling_sum(days: int, column: str) -> Column:
        train_window = Window.partitionBy("trainNumber").orderBy(F.unix_date("day"))
        return F.sum(column).over(train_window.rangeBetween(1 - days, 0))

    daily_stats = (
        current_runs(runs, parse_date("departureDate").alias("day"), final_delay())
        .filter(all_not_null("day"))
        .groupBy("trainNumber", "day")
        .agg(
            F.count("final_delay").alias("measured"),
            F.sum("final_delay").alias("minutes"),
            F.count_if(is_punctual("final_delay")).alias("punctual"),
        )
    )
    measured_7d = rolling_sum(7, "measured")
    measured_28d = rolling_sum(28, "measured")
    return daily_stats.select(
        "trainNumber",
        "day",
        measured_7d.alias("measured_7"),
        F.try_divide(rolling_sum(7, "minutes"), measured_7d).alias("mean_delay_7"),
        measured_28d.alias("measured_28"),
        F.try_divide(rolling_sum(28, "minutes"), measured_28d).alias("mean_delay_28"),
        F.try_divide(rolling_sum(28, "punctual"), measured_28d).alias(
            "punctual_share_28"
        ),
    )


def find_lateness_streaks(runs: DataFrame) -> DataFrame:
    """Find streaks of two or more consecutive runs where a train reached its final station late.

    Runs without a final delay, and days without a run, neither extend nor break a streak.
    """
    delay = F.col("final_delay")
    measured_runs = (
        current_runs(runs, final_delay())
        .filter(all_not_null(delay))
        .withColumns({"late": is_late(delay), "last_date": F.col("departureDate")})
        .withColumns({"runs": F.lit(1), "late_minutes": delay, "worst_delay": delay})
    )
    streaks = stretches(
        measured_runs,
        ["trainNumber"],
        ["departureDate", "operatorUICCode"],
        run_month(),
        alike=["late"],
        last_date=F.max,
        runs=F.sum,
        late_minutes=F.sum,
        worst_delay=F.max,
    )
    return streaks.filter(F.col("late") & (F.col("runs") >= 2)).select(
        "trainNumber",
        F.row_number()
        .over(Window.partitionBy("trainNumber").orderBy("start"))
        .alias("streak_no"),
        F.col("start.departureDate").alias("first_date"),
        "last_date",
        "runs",
        "late_minutes",
        "worst_delay",
    )


def summarize_cancellations(runs: DataFrame) -> DataFrame:
    """Count fully and partially cancelled runs, and cancelled departures, per day and category."""
    cancelled_flags = F.col("timeTableRows.cancelled")
    is_run_cancelled = is_true("cancelled")
    is_fully_cancelled = is_run_cancelled | (
        (array_size_or_zero(cancelled_flags) > 0)
        & F.forall(cancelled_flags, lambda flag: is_true(flag))
    )
    cancelled_departures = F.filter(
        select_event_fields("type", "commercialStop", "cancelled"),
        lambda e: is_departure(e["type"])
        & e.commercialStop
        & (is_run_cancelled | e.cancelled),
    )
    classified_runs = current_runs(
        runs,
        "trainCategory",
        F.when(is_fully_cancelled, "wholly")
        .when(F.array_contains(cancelled_flags, True), "partly")
        .alias("extent"),
        array_size_or_zero(cancelled_departures).alias("lost"),
    )
    return classified_runs.groupBy("departureDate", "trainCategory").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("extent") == "wholly").alias("wholly_cancelled"),
        F.count_if(F.col("extent") == "partly").alias("partly_cancelled"),
        (F.count("extent") / F.count("*")).alias("affected_share"),
        F.sum("lost").alias("lost_departures"),
    )
