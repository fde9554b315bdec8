"""Rebuild the warehouse layer by layer, optionally gated by data quality checks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from railtally.models.bronze import with_route_key, with_run_date
from railtally.models.corridor import DEFAULT_CORRIDOR, Corridor, corridor_timeliness
from railtally.models.stops import (
    build_stop_delays,
    stop_facts,
    build_stop_facts_from_unique_runs,
)
from railtally.models.tables import (
    BRONZE_RUNS,
    CORRIDOR_TIMELINESS,
    STOP_FACTS,
    TRAIN_DIMENSION,
    gold_table,
)
from railtally.models.trains import build_route_summaries, train_dimension
from railtally.operators.frames import create_literal_df, union_all
from railtally.operators.runs import find_duplicate_routes
from railtally.quality.checks import TableChecks, run_checks, run_checks_and_count
from railtally.quality.suite import (
    BRONZE_CHECKS,
    STOP_CHECKS,
    TRAIN_CHECKS,
    gold_checks,
)
from railtally.session import run_concurrently
from railtally.sources.partitions import prepare_date_partitioned_write
from railtally.sources.scratch import materialize
from railtally.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def write_bronze(
    warehouse: Warehouse, runs: DataFrame, by_day: bool = False
) -> DataFrame:
    """Overwrite the bronze table, shuffling the runs only if they are not clustered by date.

    Set `by_day` to skip that check for runs known to be read by date, such as from the lake.
    """
    bronze = with_run_date(with_route_key(runs))
    if not by_day:
        bronze = prepare_date_partitioned_write(bronze, BRONZE_RUNS.partition)
    return warehouse.replace(BRONZE_RUNS, bronze, arranged=True)


def write_train_dimension(
    warehouse: Warehouse, bronze: DataFrame, duplicate_routes: DataFrame | None = None
) -> DataFrame:
    return warehouse.replace(TRAIN_DIMENSION, train_dimension(bronze, duplicate_routes))


def write_stop_facts(
    warehouse: Warehouse, bronze: DataFrame, duplicate_routes: DataFrame | None = None
) -> DataFrame:
    return warehouse.replace(STOP_FACTS, stop_facts(bronze, repeats=duplicate_routes))


def write_silver(
    warehouse: Warehouse, bronze: DataFrame, duplicate_routes: DataFrame | None = None
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: write_train_dimension(warehouse, bronze, duplicate_routes),
        lambda: write_stop_facts(warehouse, bronze, duplicate_routes),
    )


def build_narrow_silver(
    bronze: DataFrame, max_code_length: int = DEFAULT_CORRIDOR.longest_code
) -> list[DataFrame]:
    """Materialize both silver tables concurrently in scratch space, without their list columns."""
    return run_concurrently(
        bronze.sparkSession,
        lambda: materialize(build_stop_delays(bronze)),
        lambda: materialize(build_route_summaries(bronze, max_code_length)),
    )


def write_gold(
    warehouse: Warehouse, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    stops = warehouse.read(STOP_FACTS)
    trains = warehouse.read(TRAIN_DIMENSION)
    return warehouse.replace(
        gold_table(corridor), corridor_timeliness(stops, trains, corridor)
    )


def build_unchecked(
    warehouse: Warehouse, runs: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> None:
    """Overwrite all four tables without running data quality checks."""
    bronze = write_bronze(warehouse, runs)
    write_silver(warehouse, bronze, materialize(find_duplicate_routes(bronze)))
    write_gold(warehouse, corridor)


def get_table_checks(corridor: Corridor = DEFAULT_CORRIDOR) -> dict[Table, TableChecks]:
    return {
        BRONZE_RUNS: BRONZE_CHECKS,
        TRAIN_DIMENSION: TRAIN_CHECKS,
        STOP_FACTS: STOP_CHECKS,
        CORRIDOR_TIMELINESS: gold_checks(corridor),
    }


def check_warehouse(
    warehouse: Warehouse, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Run every declared check on the stored tables and return the results."""
    table_checks = get_table_checks(corridor)
    return union_all(
        run_checks(warehouse.read(table), table_checks[table]) for table in table_checks
    )


@dataclass(frozen=True)
class Outcome:
    """The result for one table in a checked build. A skipped table has no `row_count`."""

    table_name: str
    row_count: int | None = None
    checks: Sequence[Row] = ()

    @property
    def failed_checks(self) -> list[Row]:
        return [check for check in self.checks if not check.passed]

    @property
    def status(self) -> str:
        if self.row_count is None:
            return "skipped"
        return "failed" if self.failed_checks else "passed"


def validate_table(df: DataFrame, checks: TableChecks) -> Outcome:
    """Run a stored table's checks and log each result."""
    results = run_checks_and_count(df, checks).collect()
    for table, _, column, check, failures, passed in results:
        level = logging.INFO if passed else logging.WARNING
        log.log(level, "%s on %s.%s: %d failures", check, table, column, failures)
    return Outcome(checks.table_name, results[0].row_count, results)


def build_checked(
    warehouse: Warehouse,
    runs: DataFrame,
    corridor: Corridor = DEFAULT_CORRIDOR,
    by_day: bool = False,
) -> dict[Table, Outcome]:
    """Write and validate each layer, skipping downstream layers if any check fails.

    A table that fails validation is kept for debugging. A skipped table retains its previous
    contents.
    """
    table_checks = get_table_checks(corridor)
    results = {
        table: Outcome(checks.table_name) for table, checks in table_checks.items()
    }

    def validate_and_record(table: Table, df: DataFrame) -> bool:
        results[table] = validate_table(df, table_checks[table])
        return not results[table].failed_checks

    def write_stops_from_unique_runs() -> DataFrame:
        return warehouse.replace(STOP_FACTS, build_stop_facts_from_unique_runs(bronze))

    bronze = write_bronze(warehouse, runs, by_day)
    if validate_and_record(BRONZE_RUNS, bronze):
        silver_passed = run_concurrently(
            warehouse.spark,
            lambda: validate_and_record(
                TRAIN_DIMENSION, write_train_dimension(warehouse, bronze)
            ),
            lambda: validate_and_record(STOP_FACTS, write_stops_from_unique_runs()),
        )
        if all(silver_passed):
            validate_and_record(CORRIDOR_TIMELINESS, write_gold(warehouse, corridor))
    return results


def build_report(spark: SparkSession, results: dict[Table, Outcome]) -> DataFrame:
    """Return a summary of a checked build, with one row per table."""
    records = (
        {
            "table_name": result.table_name,
            "status": result.status,
            "row_count": result.row_count,
            "failed_checks": len(result.failed_checks) if result.checks else None,
        }
        for result in results.values()
    )
    return create_literal_df(
        spark,
        records,
        "table_name string, status string, row_count bigint, failed_checks bigint",
    )
