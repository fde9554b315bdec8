"""Delay attribution and association rule mining over recorded delay causes."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import array_size_or_zero, all_not_null
from railtally.functions.events import select_event_fields, run_causes
from railtally.operators.frames import global_aggregate
from railtally.operators.runs import current_runs
from railtally.sources.scratch import materialize

MIN_RULE_RUNS = 2
MIN_RULE_SHARE = Fraction(1, 200)


def attribute_delays(runs: DataFrame) -> DataFrame:
    """Split each delay increase equally among the causes recorded on that event.

    Increases are in minutes, relative to the run's previous measured event. Those with no cause
    are aggregated into one row with `explained` set to false, so the shares sum to 1.
    """
    measured_events = F.filter(
        select_event_fields("differenceInMinutes", "causes"),
        lambda e: all_not_null(e.differenceInMinutes),
    )
    events_with_prev_delay = F.arrays_zip(
        F.col("events").alias("event"),
        F.array_prepend("events.differenceInMinutes", F.lit(0).cast("long")).alias(
            "before"
        ),
    )
    delay_increase = F.col("event.differenceInMinutes") - F.col("before")
    cause_count = array_size_or_zero("causes")
    cause_totals = materialize(
        current_runs(runs, measured_events.alias("events"))
        .select(F.inline(events_with_prev_delay))
        .select(delay_increase.alias("lost"), "event.causes")
        .filter(F.col("lost") > 0)
        .select(
            (cause_count > 0).alias("explained"),
            (F.col("lost") / F.greatest(cause_count, F.lit(1))).alias("portion"),
            F.explode_outer("causes").alias("cause"),
        )
        .groupBy("explained", "cause.categoryCode", "cause.detailedCategoryCode")
        .agg(F.count("*").alias("mentions"), F.sum("portion").alias("minutes"))
    )
    return cause_totals.withColumn(
        "share", F.col("minutes") / global_aggregate(cause_totals, F.sum("minutes"))
    )


def mine_cause_rules(
    runs: DataFrame, min_runs: int = MIN_RULE_RUNS, min_share: Fraction = MIN_RULE_SHARE
) -> DataFrame:
    """Mine association rules between detailed causes that co-occur in a run, using FP-growth.

    An itemset is frequent if it occurs in at least `min_runs` runs and at least `min_share` of the
    runs with a cause. Each of its items is the `consequent` of one rule, regardless of confidence.
    """
    cause_codes = F.array_distinct(
        F.array_compact(run_causes()["detailedCategoryCode"])
    )
    baskets = materialize(
        current_runs(runs, cause_codes.alias("items"))
        .select("items")
        .filter(array_size_or_zero("items") > 0)
    )
    basket_count = baskets.count()
    min_count = max(min_runs, math.ceil(basket_count * min_share))
    # FPGrowth uses ceil(minSupport * count), so subtract 0.5 to avoid rounding above min_count.
    min_support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    rules = (
        FPGrowth(minSupport=min_support, minConfidence=0.0)
        .fit(baskets)
        .associationRules
    )
    return rules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.get("consequent", 0).alias("consequent"),
        F.round(F.col("support") * basket_count).cast("long").alias("runs"),
        "confidence",
        "lift",
    ).filter(F.col("runs") >= min_count)
