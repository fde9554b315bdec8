"""The inclusive date range that an ingestion job covers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.times import each_day


def _date_literal(value: date | None) -> Column:
    return F.lit(value and value.isoformat()).cast("date")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `start` to `end`. A missing bound leaves that side open."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"The range is reversed: {self.start} is after {self.end}")

    @classmethod
    def parse(cls, start: str | None = None, end: str | None = None) -> "DayRange":
        return cls(
            *(date.fromisoformat(bound) if bound else None for bound in (start, end))
        )

    def holds(self, date_col: str) -> Column:
        return F.col(date_col).between(
            _date_literal(self.start or date.min), _date_literal(self.end or date.max)
        )

    def closed_by(self, df: DataFrame, date_col: str) -> "DayRange":
        """Fill missing bounds with the minimum and maximum of `date_col`."""
        if self.start and self.end:
            return self
        min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
        return DayRange(self.start or min_date, self.end or max_date)

    def each_day(self) -> Column:
        """Return a column that explodes the range into one row per day. Requires both bounds."""
        return each_day(_date_literal(self.start), _date_literal(self.end))


ALL_DAYS = DayRange()
