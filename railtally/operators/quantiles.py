"""Exact percentiles of integer values, computed from histograms."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the `frequency` of each `value` of `column` in each group."""
    return df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("frequency")
    )


def percentiles(
    counts: DataFrame, keys: Sequence[str], percents: Iterable[int]
) -> DataFrame:
    """Compute `size`, `least`, nearest-rank percentiles (e.g. `p50`) and `greatest` per group.

    `counts` is a histogram, so cost scales with a group's distinct values, not its row count.
    """
    group_window = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {
            "rank": F.sum("frequency").over(group_window.orderBy("value")),
            "size": F.sum("frequency").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("rank") * 100 >= F.col("size") * percent
        return F.min(F.when(reaches_rank, F.col("value"))).alias(f"p{percent}")

    return ranked.groupBy(*keys, "size").agg(
        F.min("value").alias("least"),
        *map(percentile, percents),
        F.max("value").alias("greatest"),
    )
