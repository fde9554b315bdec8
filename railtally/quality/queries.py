"""Data quality checks and audits, each run on the input tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.keys import RUN_KEY
from railtally.models.bronze import with_route_key
from railtally.models.corridor import corridor_timeliness
from railtally.plans import build
from railtally.quality import audits, checks, dictionary, live_reports, volumes
from railtally.quality.suite import BRONZE_CHECKS, TIMETABLE_TYPES
from railtally.sources.inputs import (
    CAUSE_CODES,
    FEED_RESPONSES,
    FINAL_RUNS,
    STATIONS,
    STOP_REPORTS,
    TRAIN_RUNS,
)
from railtally.sources.warehouse import Warehouse


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four tables without validation, then run every declared check."""
    warehouse = Warehouse.scratch(spark)
    build.build_unchecked(warehouse, TRAIN_RUNS.read(spark, data_dir))
    return build.check_warehouse(warehouse)


def not_null_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that fail each not-null check."""
    bronze = with_route_key(TRAIN_RUNS.read(spark, data_dir))
    output_cols = [*RUN_KEY, "operatorShortCode", "version"]
    return checks.find_null_rows(bronze, BRONZE_CHECKS.not_null, output_cols)


def duplicate_key_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate run keys, distinguishing repeated versions from conflicting ones."""
    return checks.find_duplicate_values(
        with_route_key(TRAIN_RUNS.read(spark, data_dir)),
        "route_sk",
        F.count_distinct("version").alias("versions"),
        F.min("version").alias("lowest_version"),
        F.max("version").alias("highest_version"),
    )


def accepted_values_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undocumented timetable types with their counts and date ranges."""
    return checks.find_unaccepted_values(
        TRAIN_RUNS.read(spark, data_dir),
        "timetableType",
        TIMETABLE_TYPES,
        F.min("departureDate").alias("first_date"),
        F.max("departureDate").alias("last_date"),
    )


def timetable_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs with an invalid sequence of departure and arrival events."""
    return audits.find_event_sequence_defects(TRAIN_RUNS.read(spark, data_dir))


def delay_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose delay is missing or inconsistent with their timestamps."""
    return audits.find_inconsistent_delays(TRAIN_RUNS.read(spark, data_dir))


def station_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations that appear in events but not in the station reference table."""
    runs = TRAIN_RUNS.read(spark, data_dir)
    return audits.find_unregistered_stations(runs, STATIONS.read(spark, data_dir))


def cause_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate recorded causes against the reference codes in effect at the time."""
    runs = TRAIN_RUNS.read(spark, data_dir)
    return audits.audit_cause_codes(runs, CAUSE_CODES.read(spark, data_dir))


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, empty and distinct value counts for each event field."""
    return volumes.profile_events(TRAIN_RUNS.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per train in each layer, from bronze to gold."""
    bronze = with_route_key(TRAIN_RUNS.read(spark, data_dir))
    stops, trains = build.build_narrow_silver(bronze)
    return volumes.reconcile_layers(
        bronze, stops, trains, corridor_timeliness(stops, trains)
    )


def document_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four tables with descriptions, then publish and return the data dictionary."""
    warehouse = Warehouse.scratch(spark)
    build.build_unchecked(warehouse, TRAIN_RUNS.read(spark, data_dir))
    return dictionary.publish_dictionary(warehouse)


def live_report_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's live reports with its final version."""
    reports = STOP_REPORTS.read(spark, data_dir)
    final_runs = FINAL_RUNS.read(spark, data_dir)
    return live_reports.reconcile_with_final_runs(reports, final_runs)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which an operator's run count is unusually low or high."""
    return volumes.compute_daily_volumes(TRAIN_RUNS.read(spark, data_dir))
