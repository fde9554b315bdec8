"""The 23 data quality checks declared on the four core tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, all_not_null
from railtally.functions.keys import RUN_KEY
from railtally.models.corridor import Corridor
from railtally.quality.checks import TableChecks

# The timetable types that the feed documents: one-off and recurring.
TIMETABLE_TYPES = ("ADHOC", "REGULAR")

BRONZE_CHECKS = TableChecks(
    "bronze",
    not_null=("route_sk", "trainNumber", "operatorUICCode", "operatorShortCode"),
    unique=("route_sk",),
    accepted_values={"timetableType": TIMETABLE_TYPES},
)

TRAIN_CHECKS = TableChecks(
    "d_train",
    not_null=(
        "train_id",
        "train_category",
        "operator_id",
        "operator_code",
        "stop_ids",
        "stop_names",
        "stop_names_string",
    ),
    accepted_values={"timetable_type": TIMETABLE_TYPES},
)

STOP_CHECKS = TableChecks(
    "f_stop",
    not_null=("stop_sk", "train_id", "station_id", "station_name"),
    unique=("stop_sk",),
)


def gold_checks(corridor: Corridor) -> TableChecks:
    return TableChecks(
        "gold",
        not_null=(
            "train_id",
            "day",
            corridor.departure_column,
            corridor.arrival_column,
        ),
    )


def run_failure_conditions() -> dict[str, Column]:
    """Return the row-level failure conditions of the bronze checks, most severe first."""
    return {
        "null_key": ~all_not_null(*RUN_KEY),
        "null_operator_code": ~all_not_null("operatorShortCode"),
        "bad_timetable_type": is_true(~F.col("timetableType").isin(*TIMETABLE_TYPES)),
    }
