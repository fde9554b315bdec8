"""Station statistics over long histories, computed in one pass without deduplicating runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.analytics.stations import PERCENTILES
from railtally.functions.columns import all_not_null
from railtally.functions.events import is_arrival, is_late
from railtally.functions.keys import run_month
from railtally.functions.times import parse_date, epoch_seconds, week_start
from railtally.operators.frames import with_columns_no_pushdown, global_aggregate
from railtally.operators.quantiles import histogram, percentiles
from railtally.operators.runs import get_all_events

# 2^14 registers: at most 16 kB per sketch, for a standard error below 1 percent.
HLL_LG_CONFIG_K = 14
HOTSPOT_SHARE_DENOMINATOR = 1_000

_STATION_COL = "stationShortCode"


def compute_delay_quantiles(runs: DataFrame) -> DataFrame:
    """Compute arrival delay quantiles in seconds, per station and month.

    Rows with a null `period` cover all months. Each month is aggregated into a histogram with
    one-second bins. Like a quantile sketch, it is mergeable and does not grow with traffic
    volume, but it is exact.
    """
    group_cols = [_STATION_COL, "period"]
    fields = [_STATION_COL, "type", "scheduledTime", "actualTime"]
    arrivals = with_columns_no_pushdown(
        get_all_events(runs, fields, [run_month().alias("period")]).filter(
            is_arrival()
        ),
        delay=epoch_seconds("actualTime") - epoch_seconds("scheduledTime"),
    )
    monthly = histogram(
        arrivals.filter(all_not_null(*group_cols, "delay")), group_cols, "delay"
    )
    with_totals = monthly.withColumn(
        "period", F.explode(F.array("period", F.lit(None)))
    )
    quantiles = percentiles(with_totals, group_cols, PERCENTILES)
    return quantiles.withColumnRenamed("size", "events").drop("least", "greatest")


def build_daily_train_sketches(runs: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of train numbers per station and departure date."""
    day = parse_date("departureDate").alias("day")
    stations = F.explode(F.array_distinct(f"timeTableRows.{_STATION_COL}")).alias(
        _STATION_COL
    )
    return (
        runs.select("trainNumber", day, "timeTableRows")
        .select("trainNumber", "day", stations)
        .filter(all_not_null("trainNumber", "day", _STATION_COL))
        .groupBy(_STATION_COL, "day")
        .agg(F.hll_sketch_agg("trainNumber", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_trains(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trains per station and week by merging daily sketches.

    Rows with a null `week_start` cover all weeks.
    """
    return (
        sketches.withColumn("week_start", week_start("day"))
        .groupingSets(
            [[_STATION_COL, "week_start"], [_STATION_COL]], _STATION_COL, "week_start"
        )
        .agg(
            F.count("*").alias("days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trains"),
        )
    )


def find_delay_hotspots(
    runs: DataFrame, share_denominator: int = HOTSPOT_SHARE_DENOMINATOR
) -> DataFrame:
    """Return the station-days that account for at least 1/`share_denominator` of all late events.

    The number of station-days does not grow with traffic volume, so exact counts cost no more
    than a frequent-items sketch would.
    """
    counts = (
        get_all_events(runs, [_STATION_COL, "differenceInMinutes"], ["departureDate"])
        .filter(is_late() & all_not_null(_STATION_COL, "departureDate"))
        .groupBy(_STATION_COL, "departureDate")
        .agg(F.count("*").alias("late_events"))
    )
    return counts.withColumn(
        "all_late_events", global_aggregate(counts, F.sum("late_events"))
    ).filter(F.col("late_events") * share_denominator >= F.col("all_late_events"))
