"""Entry points that run the load and update jobs on the input tables in a data directory.

Each call uses a new scratch lake or warehouse and returns the data it wrote there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from railtally.functions.columns import array_size_or_zero
from railtally.functions.keys import RUN_KEY
from railtally.models.bronze import with_route_key
from railtally.models.tables import BRONZE_RUNS
from railtally.operators.frames import create_empty_df, union_all, with_json_string
from railtally.plans import build, incremental, ingest, quarantine
from railtally.schemas import RUN_SCHEMA, extend_run_schema
from railtally.sources import service
from railtally.sources.days import ALL_DAYS, DayRange
from railtally.sources.inputs import FEED_RESPONSES, RUN_UPDATES, TRAIN_RUNS
from railtally.sources.lake import Lake
from railtally.sources.scratch import (
    new_scratch_path,
    get_shared_folder,
    generate_unique_name,
)
from railtally.sources.warehouse import Warehouse

SEATING_SCHEMA = """
    trainNumber bigint, departureDate string, seatCount int, serviceNote string,
    timeTableRows array<struct<stationShortCode: string, platformSector: string>>
"""
_SEATING_FIELDS = {"seatCount": IntegerType(), "serviceNote": StringType()}
_PLATFORM_FIELDS = {"platformSector": StringType()}
RUN_WITH_SEATING_SCHEMA = extend_run_schema(_SEATING_FIELDS, _PLATFORM_FIELDS)
MIGRATION_SCHEMAS = (
    RUN_SCHEMA,
    RUN_WITH_SEATING_SCHEMA,
    extend_run_schema(
        {**_SEATING_FIELDS, "trainType": IntegerType()}, _PLATFORM_FIELDS
    ),
)

RECORDED_ENDPOINT = "https://timetables.example/feeds/{feed}/trains/"
REPLAY_CLIENT = service.Client(
    transport=service.from_recording,
    attempts=1,
    fail_on_error=False,
    requests_per_task=5_000,
)


def _build_staged_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.stage(FEED_RESPONSES.read(spark, data_dir))
    return lake


def _build_updated_warehouse(
    spark: SparkSession, data_dir: str, *derived: incremental.DerivedTable
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    incremental.start_tables(warehouse, TRAIN_RUNS.read(spark, data_dir), derived)
    incremental.apply_updates(warehouse, RUN_UPDATES.read(spark, data_dir), derived)
    return warehouse


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from recorded responses to the validated gold table."""
    return ingest.refresh(
        FEED_RESPONSES.read(spark, data_dir),
        new_scratch_path(spark),
        generate_unique_name(),
        warehouse_root=get_shared_folder(spark),
    ).gold


def stage_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the daily responses of every feed and list the contents of the lake."""
    return _build_staged_lake(spark, data_dir).contents()


def ingest_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the responses and load the lake into bronze."""
    responses = FEED_RESPONSES.read(spark, data_dir)
    bronze = ingest.ingest(responses, new_scratch_path(spark), generate_unique_name())
    return with_json_string(bronze.drop(BRONZE_RUNS.partition), "timeTableRows")


def migrate_bronze_schema(
    spark: SparkSession,
    data_dir: str,
    schemas: Sequence[StructType] = MIGRATION_SCHEMAS,
) -> DataFrame:
    """Load bronze with each schema in order, and return the seating fields of the final table."""
    warehouse = Warehouse.scratch(spark)
    migration = ingest.migrate_bronze(
        warehouse, _build_staged_lake(spark, data_dir), schemas
    )
    # Union with an empty DataFrame of the output fields, so that any missing from bronze are null.
    template_df = with_route_key(
        create_empty_df(spark, RUN_WITH_SEATING_SCHEMA)
    ).select("route_sk", "version", *_SEATING_FIELDS, "timeTableRows")
    bronze_dfs = [warehouse.read(BRONZE_RUNS)] if migration.stored else []
    return union_all([template_df, *bronze_dfs]).select(
        F.lit(migration.stored).cast("int").alias("schema_no"),
        "route_sk",
        "version",
        *_SEATING_FIELDS,
        F.col("timeTableRows.platformSector").alias("platform_sectors"),
    )


def custom_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seating and platform fields that the run schema omits from the lake."""
    return _build_staged_lake(spark, data_dir).runs(StructType.fromDDL(SEATING_SCHEMA))


def checked_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse with data quality gates, and report each table's build status."""
    build_results = build.build_checked(
        Warehouse.scratch(spark), TRAIN_RUNS.read(spark, data_dir)
    )
    return build.build_report(spark, build_results)


def replace_refetched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the refetched days in a bronze table of historical runs, and return its rows."""
    warehouse = Warehouse.scratch(spark)
    build.write_bronze(warehouse, TRAIN_RUNS.read(spark, data_dir))
    days = ingest.load_staged_days(warehouse, _build_staged_lake(spark, data_dir))
    is_refetched = F.col(BRONZE_RUNS.partition).cast("string").isin(days)
    return warehouse.read(BRONZE_RUNS).select(
        "route_sk",
        "departureDate",
        "version",
        array_size_or_zero("timeTableRows.type").alias("event_count"),
        F.when(is_refetched, "feed").otherwise("history").alias("loaded_from"),
    )


def upsert_run_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates and return the run table with each run's `outcome`."""
    runs = _build_updated_warehouse(spark, data_dir).read(incremental.CURRENT_RUNS)
    return with_json_string(runs.select(*RUN_SCHEMA.names, "outcome"), "timeTableRows")


def incremental_stop_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop facts after an incremental refresh of the updated runs."""
    view = incremental.CurrentStops()
    stops = _build_updated_warehouse(spark, data_dir, view).read(view.table)
    return with_json_string(
        stops.drop("route_sk", view.table.partition), "lateness_causes"
    )


def incremental_corridor_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after an incremental refresh of the trains with updated runs."""
    view = incremental.CurrentTimeliness()
    return (
        _build_updated_warehouse(spark, data_dir, view)
        .read(view.table)
        .drop(view.table.partition)
    )


def quarantine_bad_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid runs into bronze, quarantine the rest, and return each row's `verdict`."""
    warehouse = Warehouse.scratch(spark)
    quarantine.quarantine_runs(warehouse, TRAIN_RUNS.read(spark, data_dir))
    output_cols = [*RUN_KEY, "version", "verdict"]
    accepted = warehouse.read(BRONZE_RUNS).withColumn("verdict", F.lit("accepted"))
    return accepted.select(*output_cols).union(
        warehouse.read(quarantine.REJECTED_RUNS).select(*output_cols)
    )


def validate_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every recorded response and quarantine those that cannot be loaded."""
    responses = FEED_RESPONSES.read(spark, data_dir)
    return quarantine.quarantine_responses(Warehouse.scratch(spark), responses)
