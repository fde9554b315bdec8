"""Queries that train and apply each model on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from railtally.learning import anomalies, causes, final_delay, stations
from railtally.sources.inputs import TRAIN_RUNS


def predict_final_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out run's final delay from its halfway point."""
    return final_delay.predict_final_delays(TRAIN_RUNS.read(spark, data_dir))


def predict_late_run_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out run's probability of finishing late from pre-departure features."""
    return final_delay.predict_lateness_risk(TRAIN_RUNS.read(spark, data_dir))


def classify_delay_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cause category of each held-out delay."""
    return causes.suggest_causes(TRAIN_RUNS.read(spark, data_dir))


def forecast_station_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast late arrivals per station and held-out date."""
    return stations.forecast_late_arrivals(TRAIN_RUNS.read(spark, data_dir))


def cluster_station_delay_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by their time-of-day arrival delay profiles."""
    return stations.cluster_profiles(
        stations.delay_profiles(TRAIN_RUNS.read(spark, data_dir))
    )


def anomalous_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs whose delay profile deviates from their train's baseline."""
    return anomalies.detect_anomalous_runs(TRAIN_RUNS.read(spark, data_dir))
