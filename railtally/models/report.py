"""Metrics for the lateness report, computed from the gold table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.models.corridor import DEFAULT_CORRIDOR, Corridor
from railtally.operators.frames import global_aggregate


def lateness_series(
    gold: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Return mean lateness per day and train in date order, with both overall averages."""
    avg_departure = F.avg(corridor.departure_column)
    avg_arrival = F.avg(corridor.arrival_column)
    return (
        gold.groupBy("day", "train_id")
        .agg(
            avg_departure.alias("departure_lateness"),
            avg_arrival.alias("arrival_lateness"),
        )
        .withColumn("departure_average", global_aggregate(gold, avg_departure))
        .withColumn("arrival_average", global_aggregate(gold, avg_arrival))
        .orderBy(F.asc_nulls_last("day"), "train_id")
    )


def lateness_summary(
    gold: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Return the report's summary metrics as one row. Rounded means use half-even rounding."""

    def lateness_aggs(prefix: str, column: str) -> list[Column]:
        return [
            F.zeroifnull(F.sum(column)).alias(f"{prefix}_total"),
            F.avg(column).alias(f"{prefix}_mean"),
            F.bround(F.avg(column)).cast("long").alias(f"{prefix}_mean_rounded"),
        ]

    return gold.agg(
        F.sort_array(F.collect_set("train_id")).alias("train_ids"),
        F.count("*").alias("train_days"),
        *lateness_aggs("departure", corridor.departure_column),
        *lateness_aggs("arrival", corridor.arrival_column),
    )
