"""Ingest API responses into the lake and load them into the warehouse."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtally.functions.columns import array_size_or_zero
from railtally.functions.json_text import array_elements
from railtally.functions.times import year_and_month
from railtally.models.bronze import with_route_key
from railtally.models.corridor import DEFAULT_CORRIDOR, Corridor
from railtally.models.tables import BRONZE_RUNS, CORRIDOR_TIMELINESS
from railtally.operators.frames import create_literal_df
from railtally.plans.build import Outcome, build_checked, write_bronze
from railtally.schemas import RUN_SCHEMA
from railtally.sources.days import ALL_DAYS, DayRange
from railtally.sources.lake import Lake, parse_runs, read_partitioned_files
from railtally.sources.partitions import rebalance_by, get_partition_values
from railtally.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_RUN_LINES_DIR = "run_lines"
_MALFORMED_RECORD_ERROR = "MALFORMED_RECORD_IN_PARSING"


class RefreshResult(NamedTuple):
    """Result of a refresh. If a check aborted it, `gold` is empty regardless of what is stored."""

    gold: DataFrame
    outcomes: dict[Table, Outcome]


class MigrationResult(NamedTuple):
    """The 1-based index of the last schema applied, and the error message for each failure."""

    stored: int | None
    failures: dict[int, str]


def open_project(
    spark: SparkSession, project_dir: str, namespace: str
) -> tuple[Lake, Warehouse]:
    """Return the lake and the warehouse under a project directory."""
    return Lake(spark, f"{project_dir}/lake"), Warehouse(
        spark, namespace, f"{project_dir}/warehouse"
    )


def ingest(
    responses: DataFrame,
    project_dir: str,
    namespace: str,
    days: DayRange = ALL_DAYS,
    schema: StructType | None = None,
) -> DataFrame:
    """Stage the responses for `days`, then overwrite bronze with the full contents of the lake.

    Bronze uses `schema`, which defaults to the run schema. A value that does not match its field
    type fails the job and leaves bronze unchanged.
    """
    lake, warehouse = open_project(responses.sparkSession, project_dir, namespace)
    lake.stage(responses, days)
    return write_bronze(warehouse, lake.runs(schema), by_day=True)


def migrate_bronze(
    warehouse: Warehouse, lake: Lake, schemas: Sequence[StructType]
) -> MigrationResult:
    """Reload bronze from the lake with each schema in order, skipping any the data do not match."""
    applied_version, failures = None, {}
    for schema_version, schema in enumerate(schemas, 1):
        try:
            write_bronze(warehouse, lake.runs(schema), by_day=True)
            applied_version = schema_version
        except (Py4JJavaError, PySparkException) as exc:
            if _MALFORMED_RECORD_ERROR not in str(exc):
                raise
            failures[schema_version] = (
                str(exc).rpartition("Caused by: ")[2].splitlines()[0]
            )
            log.warning(
                "Schema %d does not fit the staged runs: %s",
                schema_version,
                failures[schema_version],
            )
    return MigrationResult(applied_version, failures)


def refresh(
    responses: DataFrame,
    lake_dir: str,
    namespace: str,
    days: DayRange = ALL_DAYS,
    warehouse_root: str | None = None,
    corridor: Corridor = DEFAULT_CORRIDOR,
    schema: StructType | None = None,
) -> RefreshResult:
    """Stage the responses for `days`, then rebuild and validate every layer from the whole lake.

    Bronze uses `schema`, which must include the fields that the models need.
    """
    spark = responses.sparkSession
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, namespace, warehouse_root)
    lake.stage(responses, days)
    build_results = build_checked(warehouse, lake.runs(schema), corridor, by_day=True)
    if build_results[CORRIDOR_TIMELINESS].status == "skipped":
        delay_ddl = (
            f"`{corridor.departure_column}` bigint, `{corridor.arrival_column}` bigint"
        )
        return RefreshResult(
            create_literal_df(spark, [], f"train_id bigint, day date, {delay_ddl}"),
            build_results,
        )
    return RefreshResult(warehouse.read(CORRIDOR_TIMELINESS), build_results)


def load_staged_days(
    warehouse: Warehouse, lake: Lake, days: DayRange = ALL_DAYS
) -> list[str]:
    """Overwrite the bronze partitions of the staged `days`, and return those days.

    No other partition is read or written. A day staged as `[]` is emptied. Runs are partitioned by
    the day they were requested for, so reloading that day also replaces runs whose own date is
    missing or different. If bronze exists, runs are parsed with its current schema.
    """
    schema = RUN_SCHEMA
    if warehouse.has(BRONZE_RUNS):
        schema = (
            warehouse.read(BRONZE_RUNS).drop("route_sk", BRONZE_RUNS.partition).schema
        )
    in_range = days.holds("departure_date")
    staged_days = get_partition_values(
        lake.receipts().filter(in_range), "departure_date"
    )
    requested_date = F.col("departure_date").alias(BRONZE_RUNS.partition)
    runs = parse_runs(lake.bodies().filter(in_range), schema, requested_date)
    warehouse.replace_partitions(BRONZE_RUNS, with_route_key(runs), staged_days)
    return list(staged_days)


def write_runs_jsonl(bodies: DataFrame, lake: Lake) -> None:
    """Overwrite the lake's `run_lines` with one JSON line per run in `bodies`.

    Output is partitioned by year and month, and clustered by train. Fields outside the schema are
    preserved.
    """
    partition_cols = ["year", "month"]
    lines = bodies.select(
        *year_and_month("departure_date"),
        F.explode_outer(array_elements("body")).alias("line"),
    ).dropna(subset="line")
    keyed_lines = lines.withColumn(
        "train", F.from_json("line", "trainNumber bigint").trainNumber
    )
    sorted_lines = rebalance_by(
        keyed_lines, *partition_cols, "train"
    ).sortWithinPartitions(*partition_cols, "train")
    writer = (
        sorted_lines.drop("train").write.partitionBy(*partition_cols).mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "static").text(
        f"{lake.folder}/{_RUN_LINES_DIR}"
    )


def count_runs_jsonl(lake: Lake) -> DataFrame:
    """Count runs and events per train and month in the files written by `write_runs_jsonl`."""
    schema = "value string, year string, month string"
    lines = read_partitioned_files(
        lake.spark, f"{lake.folder}/{_RUN_LINES_DIR}", "text", schema
    )
    run = F.from_json("value", "trainNumber bigint, timeTableRows array<string>")
    return (
        lines.select("year", "month", run.alias("run"))
        .groupBy("run.trainNumber", "year", "month")
        .agg(
            F.count("*").alias("runs"),
            F.sum(array_size_or_zero("run.timeTableRows")).alias("events"),
        )
    )
