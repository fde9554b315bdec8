"""Network analysis queries, using the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from railtally.network import journeys, knock_on, rides, topology
from railtally.sources.inputs import CORRIDORS, STATIONS, TRAIN_RUNS


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the station graph."""
    runs = TRAIN_RUNS.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return topology.find_station_components(runs, stations)


def shortest_scheduled_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum running time from each corridor origin to every station."""
    runs = TRAIN_RUNS.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return topology.compute_min_running_times(
        runs, stations, CORRIDORS.read(spark, data_dir)
    )


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank centrality based on train traffic."""
    runs = TRAIN_RUNS.read(spark, data_dir)
    stations = STATIONS.read(spark, data_dir)
    return topology.compute_station_page_rank(runs, stations)


def station_pair_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality and journey time between directly connected stations."""
    return rides.compute_station_pair_punctuality(TRAIN_RUNS.read(spark, data_dir))


def fewest_trains_to_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from each corridor origin to every station."""
    return rides.compute_min_rides(
        TRAIN_RUNS.read(spark, data_dir), CORRIDORS.read(spark, data_dir)
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned transfers to commuter trains and whether they were missed due to delays."""
    return journeys.find_commuter_connections(TRAIN_RUNS.read(spark, data_dir))


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival from the default origin for each station and day."""
    return journeys.find_earliest_arrivals(TRAIN_RUNS.read(spark, data_dir))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the knock-on delay chain caused by each primary delay."""
    return knock_on.find_delay_chains(TRAIN_RUNS.read(spark, data_dir))
