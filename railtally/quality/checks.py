"""Generic column-level data quality checks that count failures and list the failing rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.operators.frames import global_aggregate
from railtally.operators.joins import split_possible_duplicates


@dataclass(frozen=True)
class TableChecks:
    """The data quality checks for a table, identified in reports by `table_name`."""

    table_name: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def on(self, column: str) -> list[str]:
        """Return the names of the checks on a column, in alphabetical order."""
        check_names = ("accepted_values", "not_null", "unique")
        return [name for name in check_names if column in getattr(self, name)]


def find_null_rows(
    df: DataFrame, columns: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Return one row per null value in `columns`, with its `column_name` and `output_cols`."""
    null_col_names = F.array(*(F.when(F.col(name).isNull(), name) for name in columns))
    exploded_df = df.select(
        F.explode(null_col_names).alias("column_name"), *output_cols
    )
    return exploded_df.filter(F.col("column_name").isNotNull())


def find_duplicate_values(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return each duplicated non-null value, with `n_records` and any `extra_aggs`."""
    value_counts = _count_values(
        df.filter(F.col(column).isNotNull()), column, extra_aggs
    )
    return value_counts.filter(F.col("n_records") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each non-null value not in `accepted_values`, with `n_records` and any `extra_aggs`."""
    return _count_values(
        df.filter(~F.col(column).isin(*accepted_values)), column, extra_aggs
    )


def _count_values(
    df: DataFrame, column: str, extra_aggs: Sequence[Column]
) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("n_records"), *extra_aggs)


def run_checks(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Run the checks and return one row per check with its number of `failures`.

    Not-null checks count rows; the other two count distinct failing values. All share one scan,
    except that each uniqueness check groups its column's hashes, then the possible duplicates.
    """
    return run_checks_and_count(df, checks).drop("row_count")


def run_checks_and_count(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Return the `run_checks` results plus the table's `row_count`, computed in the same scan."""

    def build_result(column: str, check_name: str, failures: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(check_name).alias("check_name"),
            failures.alias("failures"),
        )

    def count_duplicates(column: str) -> Column:
        _, possible_duplicates = split_possible_duplicates(df.select(column), [column])
        return global_aggregate(
            find_duplicate_values(possible_duplicates, column), F.count("*")
        )

    scan_results = [
        build_result(name, "not_null", F.count_if(F.isnull(name)))
        for name in checks.not_null
    ]
    for name, accepted_values in checks.accepted_values.items():
        invalid_value = F.when(~F.col(name).isin(*accepted_values), F.col(name))
        scan_results.append(
            build_result(name, "accepted_values", F.count_distinct(invalid_value))
        )
    uniqueness_results = [
        build_result(name, "unique", count_duplicates(name)) for name in checks.unique
    ]
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*scan_results).alias("scanned"))
        .select(
            F.lit(checks.table_name).alias("table_name"),
            "row_count",
            F.inline(F.concat("scanned", F.array(*uniqueness_results))),
        )
        .withColumn("passed", F.col("failures") == 0)
    )
