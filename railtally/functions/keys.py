"""Natural and surrogate keys of runs and stops."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.times import DATE_PATTERN, parse_date

RUN_KEY = ("trainNumber", "departureDate", "operatorUICCode")


def run_key_string() -> Column:
    """Concatenate the run key columns without a separator. Return null if any of them is null."""
    return F.concat(*(F.col(key_col).cast("string") for key_col in RUN_KEY))


def date_from_run_key() -> Column:
    """Extract the date from the run key string. Runs that share a `route_sk` get the same date."""
    return parse_date(F.regexp_extract(run_key_string(), DATE_PATTERN, 0))


def route_key() -> Column:
    """Return `route_sk`, the surrogate key of a run."""
    return F.md5(run_key_string()).alias("route_sk")


def has_route_key_collision() -> Column:
    """Return an aggregate that checks whether rows sharing a `route_sk` belong to different runs.

    Their key strings are equal, so their dates can only differ if another key column does too.
    """
    train_col, _, operator_col = RUN_KEY
    return (F.min(train_col) < F.max(train_col)) | (
        F.min(operator_col) < F.max(operator_col)
    )


def stop_key() -> Column:
    """Return `stop_sk`, the surrogate key of a run at a station. Repeat visits share the key."""
    return F.md5(F.concat("route_sk", "stationShortCode")).alias("stop_sk")


def version_sort_key() -> Column:
    """Return the sort key for run versions. Inside a struct, null compares as the lowest value."""
    return F.struct("version")


def fetch_sort_key() -> Column:
    """Return the sort key for responses fetched for the same feed and day."""
    return F.struct("fetched_at", "fetch_id")


def run_month() -> Column:
    """Return the `yyyy-MM` prefix of a run's departure date string."""
    return F.substring("departureDate", 1, len("yyyy-MM"))


def report_sort_key() -> Column:
    """Return the sort key that orders live reports by time received."""
    return F.struct("received_at", "report_id")
