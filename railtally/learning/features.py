"""Feature engineering that avoids target leakage from the held-out days."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import ColumnOrName, as_column, is_true
from railtally.functions.times import parse_date
from railtally.operators.joins import join_null_safe

DEFAULT_CUTOFF = "2023-04-17"

# Floating-point sums vary slightly with task order, so round predictions well above that noise.
PREDICTION_DIGITS = 6

_FRIDAY = 4


def is_training(cutoff: str) -> Column:
    return F.col("departureDate") < cutoff


def clip(value: ColumnOrName, low: float | Column, high: float | Column) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def weekday_flags() -> list[Column]:
    """Return Friday and weekend indicators for a run's departure date."""
    weekday = F.weekday(parse_date("departureDate"))
    return [is_true(weekday == _FRIDAY), is_true(weekday > _FRIDAY)]


def feature_vector(*values: ColumnOrName) -> Column:
    return array_to_vector(
        F.array(*(as_column(value).cast("double") for value in values))
    )


def with_target_encodings(
    df: DataFrame,
    cutoff: str,
    target: Column,
    encodings: Mapping[str, tuple[Sequence[str], float]],
    weight: Column | int = 1,
) -> DataFrame:
    """Add smoothed target encodings from earlier training days, centred on the training mean.

    `encodings` maps each new column to its grouping keys and a prior weight, which shrinks groups
    with little history towards 0. A row's own day is excluded from its group's history, so
    training rows are encoded like held-out rows. Aggregating by group and day also reduces skew
    from a dominant group.
    """
    in_training = is_training(cutoff)
    target_sum = F.sum(F.when(in_training, target))
    weight_sum = F.sum(F.when(in_training, weight))
    global_mean = df.agg(F.try_divide(target_sum, weight_sum)).first()[0] or 0.0
    enriched = df
    for name, (keys, prior_weight) in encodings.items():
        daily_keys = [*keys, "departureDate"]
        group_window = Window.partitionBy(*keys).orderBy("departureDate")
        history_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        residual_sum = F.sum(F.col("total") - global_mean * F.col("size")).over(
            history_window
        )
        encoding = F.zeroifnull(
            residual_sum / (F.sum("size").over(history_window) + prior_weight)
        )
        daily_encodings = (
            df.groupBy(*daily_keys)
            .agg(target_sum.alias("total"), weight_sum.alias("size"))
            .select(*daily_keys, encoding.alias(name))
        )
        enriched = join_null_safe(enriched, daily_encodings, daily_keys)
    return enriched
