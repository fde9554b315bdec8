"""Profiling and row count checks that detect missing, duplicated or merged data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from railtally.functions.columns import array_size_or_zero, all_not_null
from railtally.functions.times import parse_date, each_day
from railtally.operators.frames import create_literal_df, global_aggregate, union_all
from railtally.operators.joins import join_null_safe
from railtally.operators.runs import get_all_events, current_runs
from railtally.schemas import EVENT_SCHEMA
from railtally.sources.scratch import materialize

BASELINE_WEEKS = 4
VOLUME_ANOMALY_FACTOR = 2

_TIME_FIELDS = ("scheduledTime", "liveEstimateTime", "actualTime")


def profile_events(runs: DataFrame) -> DataFrame:
    """Return null, empty and exact distinct value counts for each scalar event field."""
    fields = [
        field.name for field in EVENT_SCHEMA if isinstance(field.dataType, AtomicType)
    ]

    def count_values(group_cols: list[str]) -> DataFrame:
        return (
            get_all_events(runs, group_cols)
            .groupBy(*group_cols)
            .agg(F.count("*").alias("times"))
            .select("times", *(F.col(name).cast("string") for name in group_cols))
            .unpivot("times", group_cols, "field_name", "value")
        )

    # Group the low-cardinality fields together in one scan; scan each time field separately.
    value, frequency = F.col("value"), F.col("times")
    low_cardinality_counts = (
        count_values([name for name in fields if name not in _TIME_FIELDS])
        .groupBy("field_name", value)
        .agg(F.sum(frequency).alias("times"))
    )
    profiles = (
        union_all(
            [low_cardinality_counts, *(count_values([name]) for name in _TIME_FIELDS)]
        )
        .groupBy("field_name")
        .agg(
            F.sum(frequency).alias("events"),
            F.sum(F.when(value.isNull(), frequency)).alias("nulls"),
            F.sum(F.when(value == "", frequency)).alias("empties"),
            F.count(value).alias("distinct_values"),
        )
    )
    field_names_df = create_literal_df(
        runs.sparkSession,
        ({"field_name": name} for name in fields),
        "field_name string",
    )
    return field_names_df.join(profiles, "field_name", "left").fillna(0)


def reconcile_layers(
    bronze: DataFrame, stops: DataFrame, trains: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return row counts per train in each layer. Null train numbers form a single group."""
    event_count = array_size_or_zero("timeTableRows.type")
    counts = bronze.groupBy(F.col("trainNumber").alias("train_id")).agg(
        F.count("*").alias("bronze_rows"),
        F.count_distinct("route_sk").alias("distinct_runs"),
        F.count_if(event_count == 0).alias("empty_rows"),
        F.sum(event_count).alias("events"),
    )
    layers = {"stop_rows": stops, "dimension_rows": trains, "gold_rows": gold}
    for count_col, layer_df in layers.items():
        layer_counts = layer_df.groupBy("train_id").agg(F.count("*").alias(count_col))
        counts = join_null_safe(counts, layer_counts, ["train_id"], "left")
    return counts.fillna(0, list(layers))


def compute_daily_volumes(runs: DataFrame) -> DataFrame:
    """Compare each operator's daily run count with the median for that weekday in prior weeks.

    A day is flagged `low` or `high` when it differs from the baseline by more than a factor of two.
    """
    operator_col = "operatorUICCode"
    daily_counts = materialize(
        current_runs(runs, "version")
        .groupBy(operator_col, parse_date("departureDate").alias("day"))
        .agg(F.count("*").alias("runs"))
        .filter(all_not_null("day"))
    )
    date_spine = (
        daily_counts.select(operator_col)
        .distinct()
        .withColumn("first", global_aggregate(daily_counts, F.min("day")))
        .withColumn("last", global_aggregate(daily_counts, F.max("day")))
        .select(operator_col, each_day("first", "last").alias("day"))
    )
    window = Window.partitionBy(operator_col).orderBy("day")
    weekly_lags = [
        F.lag("runs", 7 * week).over(window) for week in range(1, BASELINE_WEEKS + 1)
    ]
    num_weeks = F.array_size("earlier")
    middle_values = (
        F.get("earlier", F.shiftright(n, 1)) for n in (num_weeks - 1, num_weeks)
    )
    volume = F.col("runs")
    baseline = F.col("baseline")
    flag = (
        F.when(baseline.isNull(), "unknown")
        .when(volume * VOLUME_ANOMALY_FACTOR < baseline, "low")
        .when(volume > baseline * VOLUME_ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        date_spine.join(daily_counts, [operator_col, "day"], "left")
        .fillna({"runs": 0})
        .withColumn("earlier", F.sort_array(F.array_compact(F.array(*weekly_lags))))
        .withColumn("baseline", sum(middle_values) / 2)
        .select(operator_col, "day", volume, baseline, flag.alias("flag"))
    )
