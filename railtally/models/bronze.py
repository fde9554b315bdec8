"""Bronze: raw train runs with a surrogate key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.keys import route_key
from railtally.functions.times import (
    parse_date,
    timestamp_ntz_from_micros,
    required_micros,
)
from railtally.operators.runs import explode_events


def with_route_key(runs: DataFrame) -> DataFrame:
    """Add `route_sk` as the first column. Nothing is filtered, trimmed or deduplicated."""
    return runs.select(route_key(), "*")


def with_run_date(df: DataFrame) -> DataFrame:
    """Add the `run_date` partition column, which is null if `departureDate` cannot be parsed."""
    return df.withColumn("run_date", parse_date("departureDate"))


def flat_events(bronze: DataFrame) -> DataFrame:
    """Return one row per timetable event with all its fields and `scheduledTime` as a timestamp.

    `cancelled` is the event-level flag. An unparseable scheduled time fails the job.
    """
    runs = bronze.select(
        "route_sk", "trainNumber", "version", F.col("timeTableRows").alias("events")
    )
    scheduled_time = timestamp_ntz_from_micros(required_micros("scheduledTime"))
    return explode_events(runs).withColumn("scheduledTime", scheduled_time)
