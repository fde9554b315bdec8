"""The rail network graph, with registered stations as nodes and legs as edges.

Regardless of input size, legs are first aggregated to one row per pair of adjacent stations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.events import select_event_fields
from railtally.functions.times import epoch_seconds
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.graph import connected_components, page_rank, shortest_paths
from railtally.operators.runs import get_current_legs, explode_legs
from railtally.sources.scratch import materialize

PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85


def _get_all_legs(runs: DataFrame, *fields: str) -> DataFrame:
    return explode_legs(
        runs.select(select_event_fields("stationShortCode", "type", *fields))
    )


def _select_station_codes(stations: DataFrame, alias: str) -> DataFrame:
    return stations.select(F.col("stationShortCode").alias(alias))


def _build_edges(legs: DataFrame, stations: DataFrame, weight: Column) -> DataFrame:
    """Aggregate legs into weighted, directed edges between different registered stations."""
    return (
        legs.filter(F.col("from_station") != F.col("to_station"))
        .groupBy(
            F.col("from_station").alias("source"), F.col("to_station").alias("target")
        )
        .agg(weight.alias("weight"))
        .join(_select_station_codes(stations, "source"), "source", "left_semi")
        .join(_select_station_codes(stations, "target"), "target", "left_semi")
        .select("source", "target", "weight")
    )


def find_station_components(runs: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each registered station with its connected component and direct neighbour count."""
    edges = materialize(_build_edges(_get_all_legs(runs), stations, F.count("*")))
    undirected_edges = edges.select("source", "target").union(
        edges.select("target", "source")
    )
    neighbour_counts = undirected_edges.groupBy(F.col("source").alias("node")).agg(
        F.count_distinct("target").alias("neighbours")
    )
    return (
        connected_components(_select_station_codes(stations, "node"), edges)
        .join(neighbour_counts, "node", "left")
        .fillna({"neighbours": 0})
        .withColumnRenamed("node", "stationShortCode")
    )


def compute_min_running_times(
    runs: DataFrame, stations: DataFrame, origins: DataFrame
) -> DataFrame:
    """Compute minimum scheduled seconds from each registered `origin`, excluding dwell time."""
    legs = with_columns_no_pushdown(
        _get_all_legs(runs, "scheduledTime"),
        seconds=epoch_seconds("arrival.scheduledTime")
        - epoch_seconds("departure.scheduledTime"),
    )
    edges = _build_edges(legs.filter(F.col("seconds") > 0), stations, F.min("seconds"))
    valid_origins = _select_station_codes(stations, "origin").join(
        origins, "origin", "left_semi"
    )
    return shortest_paths(valid_origins, edges).toDF(
        "origin", "stationShortCode", "seconds", "links"
    )


def compute_station_page_rank(
    runs: DataFrame,
    stations: DataFrame,
    iterations: int = PAGE_RANK_ITERATIONS,
    damping: float = PAGE_RANK_DAMPING,
) -> DataFrame:
    """Compute the PageRank of each connected station, with edges weighted by leg count."""
    edges = materialize(_build_edges(get_current_legs(runs), stations, F.count("*")))
    legs_in = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("legs_in")
    )
    legs_out = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("legs_out")
    )
    return (
        page_rank(edges, iterations, damping)
        .join(legs_in, "node", "left")
        .join(legs_out, "node", "left")
        .fillna(0, ["legs_in", "legs_out"])
        .withColumnRenamed("node", "stationShortCode")
    )
