"""General column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true where none of the values is null."""
    return all_of(as_column(value).isNotNull() for value in values)


def is_true(flag: ColumnOrName) -> Column:
    """Evaluate a nullable flag or condition, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def array_size_or_zero(array_col: ColumnOrName) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def last_element(array_col: ColumnOrName) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return F.try_element_at(array_col, F.lit(-1))


def nulls_last_key(*values: ColumnOrName) -> Column:
    """Build a struct that sorts like `ORDER BY values NULLS LAST` in `min_by` and `sort_array`."""
    fields = []
    for index, value in enumerate(map(as_column, values)):
        fields += [
            value.isNull().alias(f"missing_{index}"),
            value.alias(f"value_{index}"),
        ]
    return F.struct(*fields)


def fingerprint(value: ColumnOrName) -> Column:
    """Hash an array or struct with SHA-256 for use as a compact shuffle and join key."""
    return F.unhex(F.sha2(F.to_json(value), 256))
