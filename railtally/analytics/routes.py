"""History, variants and similarity of the actual routes of runs, including the terminus."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import array_size_or_zero
from railtally.functions.events import (
    is_departure,
    select_indexed_events,
    visited_stations,
)
from railtally.functions.keys import RUN_KEY, run_month
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.joins import join_skew_aware
from railtally.operators.ordered import stretches
from railtally.operators.runs import current_runs
from railtally.operators.similarity import find_similar_sets
from railtally.sources.scratch import materialize

MIN_SIMILARITY = Fraction(4, 5)
MIN_SIMILAR_STATIONS = 3


def compute_route_progress(runs: DataFrame) -> DataFrame:
    """Return one row per departure, with the run's cumulative departure station IDs and codes."""
    indexed_events = select_indexed_events("type", "stationUICCode", "stationShortCode")
    departures = F.filter(indexed_events, lambda event: is_departure(event["type"]))
    departure_no = F.col("index") + 1
    return (
        current_runs(runs, departures.alias("left"))
        .select(
            *RUN_KEY, "left", F.posexplode("left.event_pos").alias("index", "event_pos")
        )
        .select(
            *RUN_KEY,
            "event_pos",
            departure_no.alias("departure_no"),
            F.slice("left.stationUICCode", 1, departure_no).alias("stop_ids"),
            F.slice("left.stationShortCode", 1, departure_no).alias("stop_names"),
        )
    )


def build_route_history(runs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each train's route, category and operator.

    A period is valid until the next period's `valid_from`; days without a run do not close it.
    Missing station codes appear as `?` in the route.
    """
    tracked_cols = ["route", "trainCategory", "operatorUICCode"]
    routes = (
        current_runs(runs, visited_stations(), "trainCategory")
        .filter(array_size_or_zero("stations") > 0)
        .withColumns({"route": F.array_join("stations", "-", "?"), "runs": F.lit(1)})
    )
    order_cols = ["departureDate", "operatorUICCode"]
    periods = stretches(
        routes, ["trainNumber"], order_cols, run_month(), alike=tracked_cols, runs=F.sum
    )
    train_window = Window.partitionBy("trainNumber").orderBy("start")
    return periods.select(
        "trainNumber",
        F.row_number().over(train_window).alias("period_no"),
        *tracked_cols,
        F.col("start.departureDate").alias("valid_from"),
        F.lead("start.departureDate").over(train_window).alias("valid_to"),
        "runs",
    )


def rank_route_variants(runs: DataFrame) -> DataFrame:
    """Rank distinct station sequences by run count within each origin and terminus pair.

    Variants with equal run counts share a rank, so only the distinct counts need to be sorted.
    """
    is_complete = (array_size_or_zero("stations") >= 2) & F.forall(
        "stations", lambda code: code.isNotNull()
    )
    variants = materialize(
        current_runs(runs, visited_stations())
        .filter(is_complete)
        .groupBy("stations")
        .agg(
            F.element_at("stations", 1).alias("origin"),
            F.element_at("stations", -1).alias("terminus"),
            F.count("*").alias("runs"),
            F.count_distinct("trainNumber").alias("trains"),
        )
    )
    join_keys = ["origin", "terminus", "runs"]
    endpoint_window = Window.partitionBy("origin", "terminus")
    run_count = F.col("runs")
    tie_count = F.col("tied")
    higher_ranked_count = (
        F.sum(tie_count).over(endpoint_window.orderBy(run_count.desc())) - tie_count
    )
    ranks = (
        variants.groupBy(*join_keys)
        .agg(F.count("*").alias("tied"))
        .withColumn(
            "share", run_count / F.sum(run_count * tie_count).over(endpoint_window)
        )
        .withColumn("place", (higher_ranked_count + 1).cast("int"))
    )
    return join_skew_aware(variants, ranks.drop("tied"), join_keys)


def find_similar_routes(
    runs: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find all pairs of similar station sets across all run versions, ignoring direction."""
    stations = F.sort_array(
        F.array_compact(F.array_distinct("timeTableRows.stationShortCode"))
    )
    station_sets = with_columns_no_pushdown(runs, items=stations).filter(
        array_size_or_zero("items") >= MIN_SIMILAR_STATIONS
    )
    return find_similar_sets(station_sets, threshold).withColumnsRenamed(
        {"lesser": "route_a", "greater": "route_b"}
    )
