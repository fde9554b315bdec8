"""Queries for the core tables and the lateness report, using the input tables in a data directory.

Queries that write tables do so in a new scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.models import report
from railtally.models.bronze import flat_events, with_route_key
from railtally.models.corridor import (
    DEFAULT_CORRIDOR,
    corridor_timeliness,
    split_delays_by_sign,
    compute_timeliness_by_corridor,
)
from railtally.models.stops import build_stop_delays, join_stops_to_trains
from railtally.models.tables import (
    ALL_CORRIDORS,
    BRONZE_RUNS,
    CORRIDOR_TIMELINESS,
    STOP_FACTS,
)
from railtally.models.trains import build_route_summaries
from railtally.operators.frames import query_dataframe, with_json_string
from railtally.plans import build
from railtally.sources.inputs import CORRIDORS, TRAIN_RUNS
from railtally.sources.warehouse import Warehouse

STATION_OVERVIEW_SQL = """
    SELECT station_name,
           count(*) AS stops,
           count(DISTINCT stop.train_id) AS trains,
           count(corridor.train_id) AS corridor_stops,
           avg(arrival_lateness) AS mean_arrival_lateness
    FROM {stops} AS stop
    LEFT JOIN (SELECT DISTINCT train_id FROM {gold}) AS corridor
        ON stop.train_id = corridor.train_id
    GROUP BY station_name
"""


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_route_key(TRAIN_RUNS.read(spark, data_dir))


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the gold table, since the report needs no other layer."""
    gold = corridor_timeliness(*build.build_narrow_silver(_bronze(spark, data_dir)))
    return Warehouse.scratch(spark).replace(CORRIDOR_TIMELINESS, gold)


def load_bronze_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the runs with their surrogate keys to bronze and read them back."""
    bronze = build.write_bronze(
        Warehouse.scratch(spark), TRAIN_RUNS.read(spark, data_dir)
    )
    return with_json_string(bronze.drop(BRONZE_RUNS.partition), "timeTableRows")


def build_train_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze and the train dimension, and return the stored dimension."""
    warehouse = Warehouse.scratch(spark)
    bronze = build.write_bronze(warehouse, TRAIN_RUNS.read(spark, data_dir))
    return build.write_train_dimension(warehouse, bronze)


def build_stop_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze and the stop fact table, and return the stored facts."""
    warehouse = Warehouse.scratch(spark)
    bronze = build.write_bronze(warehouse, TRAIN_RUNS.read(spark, data_dir))
    return with_json_string(
        build.write_stop_facts(warehouse, bronze), "lateness_causes"
    )


def build_corridor_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver tables, then write and return the default corridor's gold table."""
    warehouse = Warehouse.scratch(spark)
    build.write_silver(warehouse, _bronze(spark, data_dir))
    return build.write_gold(warehouse)


def all_corridors_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a single gold table covering all requested corridors and read it back."""
    bronze = _bronze(spark, data_dir)
    corridors = CORRIDORS.read(spark, data_dir)
    code_length = F.greatest(F.length("origin"), F.length("destination"))
    (longest_code,) = corridors.agg(F.zeroifnull(F.max(code_length))).first()
    trains = build_route_summaries(bronze, longest_code)
    timeliness = compute_timeliness_by_corridor(
        build_stop_delays(bronze), trains, corridors
    )
    return Warehouse.scratch(spark).replace(ALL_CORRIDORS, timeliness)


def lateness_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's bar chart series from the stored gold table."""
    return report.lateness_series(_build_gold(spark, data_dir))


def lateness_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's summary metrics from the stored gold table."""
    return report.lateness_summary(_build_gold(spark, data_dir))


def timetable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the runs to one row per timetable event."""
    return with_json_string(flat_events(_bronze(spark, data_dir)), "causes")


def stops_with_train_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stops with their train's category, operator and route length."""
    bronze = _bronze(spark, data_dir)
    return join_stops_to_trains(
        build_stop_delays(bronze), build_route_summaries(bronze)
    )


def corridor_delay_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stop delays of the default corridor's trains into lateness and earliness."""
    bronze = _bronze(spark, data_dir)
    return split_delays_by_sign(
        build_stop_delays(bronze),
        build_route_summaries(bronze, DEFAULT_CORRIDOR.longest_code),
    )


def adhoc_sql_on_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four tables, then run the station overview SQL against the warehouse."""
    warehouse = Warehouse.scratch(spark)
    build.build_unchecked(warehouse, TRAIN_RUNS.read(spark, data_dir))
    statement = STATION_OVERVIEW_SQL.format(
        stops=warehouse.name_of(STOP_FACTS), gold=warehouse.name_of(CORRIDOR_TIMELINESS)
    )
    return warehouse.sql(statement, returns=True)


def preview_unsaved_runs(
    spark: SparkSession, data_dir: str, limit: int = 1
) -> DataFrame:
    """Preview the parsed runs with SQL without writing any tables."""
    statement = f"SELECT * FROM parsed_runs LIMIT {limit:d}"
    runs = query_dataframe(TRAIN_RUNS.read(spark, data_dir), "parsed_runs", statement)
    return with_json_string(runs, "timeTableRows")
