"""Feed timestamp parsing and date/time arithmetic, independent of the session time zone.

An *instant* is a time-zone-aware timestamp or an epoch offset. Times are stored and returned as
`timestamp_ntz` values in UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_ISO_DATE_REGEX = rf"\A{DATE_PATTERN}\z"
_ISO_TIMESTAMP_REGEX = (
    rf"\A{DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_REGEX), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp ending in `Z` or an offset, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_REGEX), text.try_cast("timestamp"))


def epoch_seconds(text: ColumnOrName) -> Column:
    """Convert a timestamp string to whole epoch seconds, returning null if invalid."""
    return F.unix_seconds(parse_timestamp(text))


def epoch_micros(text: ColumnOrName) -> Column:
    """Convert a timestamp string to epoch microseconds, returning null if invalid."""
    return F.unix_micros(parse_timestamp(text))


def required_micros(text: ColumnOrName) -> Column:
    """Like `epoch_micros`, but fail the job on an invalid timestamp. Nulls pass through."""
    text = as_column(text)
    parse_error = F.raise_error(
        F.concat(F.lit("Unreadable time text: '"), text, F.lit("'"))
    )
    return F.coalesce(epoch_micros(text), F.when(text.isNotNull(), parse_error))


def validate_timestamp_string(text: ColumnOrName) -> Column:
    """Return the string unchanged, or fail the job if it is invalid, as in `required_micros`."""
    return F.when(required_micros(text).isNotNull(), as_column(text))


def timestamp_ntz_from_micros(micros: ColumnOrName) -> Column:
    return F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def timestamp_ntz_from_seconds(seconds: ColumnOrName) -> Column:
    return timestamp_ntz_from_micros(as_column(seconds) * MICROS_PER_SECOND)


def utc_hour(text: ColumnOrName) -> Column:
    """Extract the UTC hour from a timestamp string, returning null if invalid."""
    return F.hour(timestamp_ntz_from_seconds(epoch_seconds(text)))


def period_index(epoch_offset: ColumnOrName, period_length: int) -> Column:
    """Return the index of the period containing `epoch_offset`. Both arguments share a unit."""
    return F.floor(as_column(epoch_offset) / period_length)


def utc_date(seconds: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(seconds, SECONDS_PER_DAY).cast("int"))


def minutes(count: int | Column) -> Column:
    """Build an interval of `count` minutes for timestamp arithmetic and duration comparisons."""
    return F.make_dt_interval(mins=F.lit(count))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in signed fractional seconds for two `timestamp_ntz` values."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def floor_timestamp(timestamp: ColumnOrName, step_minutes: int) -> Column:
    """Round a `timestamp_ntz` down to a multiple of `step_minutes` since midnight."""
    timestamp = as_column(timestamp)
    elapsed = F.hour(timestamp) * 60 + F.minute(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + minutes(
        elapsed - elapsed % step_minutes
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def each_day(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    epoch_days = F.sequence(F.unix_date(start_date), F.unix_date(end_date), F.lit(1))
    return F.explode(
        F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day))
    )


def year_and_month(day: ColumnOrName) -> list[Column]:
    """Return the zero-padded `year` and `month` partition columns for a date."""
    return [
        F.date_format(day, "yyyy").alias("year"),
        F.date_format(day, "MM").alias("month"),
    ]
