"""Service calendars: each train's weekly operating pattern and its exception dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import all_not_null
from railtally.functions.times import parse_date
from railtally.operators.runs import current_runs


def infer_service_calendars(runs: DataFrame) -> DataFrame:
    """Infer each train's `weekdays` (Monday is 1), `missing_dates` and `extra_dates`.

    A weekday is in the pattern if the train has a regular run on at least two, and more than half,
    of its occurrences from the train's first date to its last. Cancelled runs are included. Runs
    are first deduplicated by train and date, so array sizes are bounded by the date range.
    """
    day = F.col("day")
    first_day = F.col("first")
    last_day = F.col("last")
    trains = (
        current_runs(runs, (F.col("timetableType") == "REGULAR").alias("regular"))
        .groupBy("trainNumber", F.unix_date(parse_date("departureDate")).alias("day"))
        .agg(F.max("regular").alias("regular"))
        .filter(all_not_null(day))
        .groupBy("trainNumber")
        .agg(
            F.min(day).alias("first"),
            F.max(day).alias("last"),
            F.sort_array(F.collect_list(day)).alias("dates"),
            F.collect_list(F.when(F.col("regular"), _epoch_day_to_weekday(day))).alias(
                "regular_weekdays"
            ),
        )
    )

    def is_service_weekday(weekday: Column) -> Column:
        regular_count = F.size(
            F.filter("regular_weekdays", lambda run_weekday: run_weekday == weekday)
        )
        first_occurrence = first_day + F.pmod(
            weekday - _epoch_day_to_weekday(first_day), F.lit(7)
        )
        return (regular_count >= 2) & (
            2 * regular_count > F.floor((last_day - first_occurrence) / 7) + 1
        )

    expected_days = F.filter(
        F.sequence(first_day, last_day),
        lambda day: F.array_contains("weekdays", _epoch_day_to_weekday(day)),
    )
    return (
        trains.withColumn(
            "weekdays", F.filter(F.sequence(F.lit(1), F.lit(7)), is_service_weekday)
        )
        .withColumn("pattern", expected_days)
        .select(
            "trainNumber",
            F.date_from_unix_date(first_day).alias("first_date"),
            F.date_from_unix_date(last_day).alias("last_date"),
            F.size("dates").cast("long").alias("days"),
            "weekdays",
            _epoch_days_to_strings(F.array_except("pattern", "dates")).alias(
                "missing_dates"
            ),
            _epoch_days_to_strings(F.array_except("dates", "pattern")).alias(
                "extra_dates"
            ),
        )
    )


def _epoch_day_to_weekday(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 (a Thursday) to an ISO weekday."""
    return F.pmod(epoch_day + 3, F.lit(7)) + 1


def _epoch_days_to_strings(epoch_days: Column) -> Column:
    return F.transform(
        epoch_days, lambda day: F.date_from_unix_date(day).cast("string")
    )
