"""Delay metrics by station and commuter line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, all_not_null
from railtally.functions.events import is_arrival, is_departure, is_late, is_punctual
from railtally.functions.times import (
    timestamp_ntz_from_seconds,
    epoch_seconds,
    utc_date,
)
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.quantiles import histogram, percentiles
from railtally.operators.runs import get_current_events

LOCAL_TIMEZONE = "Europe/Helsinki"
PERCENTILES = (50, 90, 99)

_STATION_COL = "stationShortCode"
_DELAY_COL = "differenceInMinutes"


def build_daily_scorecard(runs: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate arrival counts and punctuality of stopping trains by station and scheduled UTC day.

    Cancelled arrivals are counted but excluded from the delay metrics.
    """
    fields = [
        _STATION_COL,
        "type",
        "trainStopping",
        "cancelled",
        "scheduledTime",
        _DELAY_COL,
    ]
    arrivals = get_current_events(runs, fields).filter(
        is_arrival() & F.col("trainStopping")
    )
    delay = F.when(~is_true("cancelled"), F.col(_DELAY_COL))
    metrics = (
        with_columns_no_pushdown(arrivals, day=utc_date(epoch_seconds("scheduledTime")))
        .filter(all_not_null(_STATION_COL, "day"))
        .groupBy(_STATION_COL, "day")
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if("cancelled").alias("cancelled"),
            F.count(delay).alias("measured"),
            F.count_if(is_punctual(delay)).alias("punctual"),
            F.avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
    enriched = metrics.join(
        stations.select(_STATION_COL, "stationName"), _STATION_COL, "left"
    )
    return enriched.select(_STATION_COL, "day", "stationName", *metrics.columns[2:])


def compute_delay_percentiles(runs: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per station, separately for arrivals and departures."""
    group_cols = [_STATION_COL, "type"]
    events = (
        get_current_events(runs, [*group_cols, _DELAY_COL])
        .filter(is_arrival() | is_departure())
        .filter(all_not_null(_STATION_COL, _DELAY_COL))
    )
    counts = histogram(events, group_cols, _DELAY_COL)
    return percentiles(counts, group_cols, PERCENTILES).withColumnsRenamed(
        {"size": "events", "least": "min_delay", "greatest": "max_delay"}
    )


def compute_local_hour_profile(
    runs: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Aggregate passenger departures by commuter line, local weekday (1 is Monday) and local hour.

    Runs without a line are grouped under a null `line`.
    """
    line = F.nullif("commuterLineID", F.lit("")).alias("line")
    fields = ["type", "commercialStop", "scheduledTime", _DELAY_COL]
    departures = get_current_events(runs, fields, [line]).filter(
        is_departure() & F.col("commercialStop") & all_not_null(_DELAY_COL)
    )
    scheduled_utc = timestamp_ntz_from_seconds(epoch_seconds("scheduledTime"))
    return (
        with_columns_no_pushdown(
            departures,
            local=F.convert_timezone(F.lit("UTC"), F.lit(timezone), scheduled_utc),
        )
        .filter(all_not_null("local"))
        .groupBy(
            "line",
            (F.weekday("local") + 1).alias("weekday"),
            F.hour("local").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_late()).alias("late"),
            F.avg(_DELAY_COL).alias("mean_delay"),
        )
    )
