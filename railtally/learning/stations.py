"""Forecast late arrivals per station and cluster stations by time-of-day delay profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, array_size_or_zero, all_not_null
from railtally.functions.events import select_event_fields, is_arrival, is_late
from railtally.functions.times import utc_hour
from railtally.learning.features import (
    DEFAULT_CUTOFF,
    PREDICTION_DIGITS,
    clip,
    feature_vector,
    is_training,
    weekday_flags,
    with_target_encodings,
)
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.runs import get_current_events, current_runs
from railtally.session import run_concurrently
from railtally.sources.scratch import materialize

BAND_HOURS = 4
MIN_PROFILE_ARRIVALS = 30
NUM_CLUSTERS = 4

_STATION = "stationShortCode"
_KMEANS_PARTITIONS = 4
_KMEANS_SEEDS = (1, 2, 3)


def _aggregate_station_days(runs: DataFrame, cutoff: str) -> DataFrame:
    """Aggregate arrivals, late arrivals and the mean train target encoding by station and date."""
    arrival_events = F.filter(
        select_event_fields(_STATION, "type", "differenceInMinutes"),
        lambda event: is_arrival(event["type"]) & all_not_null(event[_STATION]),
    )
    outcomes = F.transform(
        arrival_events,
        lambda event: F.struct(
            event[_STATION].alias(_STATION),
            is_true(is_late(event.differenceInMinutes)).alias("late"),
        ),
    )
    arrivals_df = materialize(current_runs(runs, outcomes.alias("calls")))
    late_count = array_size_or_zero(F.array_remove("calls.late", False))
    train_encodings = {"train_record": (["trainNumber"], 50)}
    return (
        with_target_encodings(
            arrivals_df,
            cutoff,
            late_count,
            train_encodings,
            weight=array_size_or_zero("calls"),
        )
        .select("departureDate", "train_record", F.inline("calls"))
        .groupBy(_STATION, "departureDate")
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if("late").alias("late_arrivals"),
            F.avg("train_record").alias("train_record"),
        )
    )


def forecast_late_arrivals(runs: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Return a `forecast` of late arrivals per holdout date for each station seen in training.

    A linear regression predicts the late rate from the station and train target encodings and
    the weekday. The forecast is the median of a Poisson distribution with the resulting mean,
    because the median minimises absolute error.
    """
    arrival_count = F.col("arrivals")
    late_count = F.col("late_arrivals")
    station_days_df = materialize(_aggregate_station_days(runs, cutoff))
    station_encodings = {"station_record": ([_STATION], 30)}
    examples_df = materialize(
        with_target_encodings(
            station_days_df, cutoff, late_count, station_encodings, weight=arrival_count
        )
        .withColumn(
            "features",
            feature_vector("station_record", "train_record", *weekday_flags()),
        )
        .withColumn("label", late_count / arrival_count)
    )
    training_df = examples_df.filter(is_training(cutoff))
    holdout_df = examples_df.filter(~is_training(cutoff)).join(
        training_df.select(_STATION).distinct(), _STATION, "left_semi"
    )
    if training_df.isEmpty():
        predictions_df = holdout_df.withColumn("prediction", F.lit(0.0))
    else:
        estimator = LinearRegression(
            weightCol="arrivals", regParam=0.001, solver="normal"
        )
        predictions_df = estimator.fit(training_df).transform(holdout_df)
    poisson_mean = F.round(arrival_count * clip("prediction", 0, 1), PREDICTION_DIGITS)
    forecast = F.floor(poisson_mean + 1 / 3).cast("double")
    return predictions_df.select(
        _STATION, "departureDate", arrival_count, late_count, forecast.alias("forecast")
    )


def delay_profiles(runs: DataFrame) -> DataFrame:
    """Return each station's `profile`: its late-arrival rate per UTC time band.

    Stations with fewer than `MIN_PROFILE_ARRIVALS` arrivals are excluded. A band with no arrivals
    falls back to the station's overall rate.
    """
    fields = [_STATION, "type", "scheduledTime", "differenceInMinutes"]
    arrivals_df = get_current_events(runs, fields).filter(is_arrival())
    late_flag = is_late().cast("int")

    def band_late_rate(band: int) -> Column:
        return F.coalesce(
            F.avg(F.when(F.col("band") == band, late_flag)), F.avg(late_flag)
        )

    profile = F.array(*map(band_late_rate, range(24 // BAND_HOURS)))
    return (
        with_columns_no_pushdown(
            arrivals_df, band=F.floor(utc_hour("scheduledTime") / BAND_HOURS)
        )
        .filter(all_not_null(_STATION, "band", late_flag))
        .groupBy(_STATION)
        .agg(profile.alias("profile"), F.count("*").alias("size"))
        .filter(F.col("size") >= MIN_PROFILE_ARRIVALS)
        .drop("size")
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a k-means `cluster_id` to each station's profile, using the lowest-cost of several fits.

    Initialisation samples rows by position, so the input is repartitioned and sorted first to
    make the result deterministic.
    """
    features_df = materialize(profiles_df).withColumn(
        "features", array_to_vector("profile")
    )
    if features_df.isEmpty():
        return features_df.select(*profiles_df.columns, F.lit(0).alias("cluster_id"))
    sorted_df = features_df.repartition(
        _KMEANS_PARTITIONS, _STATION
    ).sortWithinPartitions(_STATION)

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        estimator = KMeans(k=num_clusters, seed=seed, maxIter=100, solver="row")
        return estimator.setPredictionCol("cluster_id").fit(sorted_df)

    models = run_concurrently(
        profiles_df.sparkSession, *(partial(fit_kmeans, seed) for seed in _KMEANS_SEEDS)
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost, PREDICTION_DIGITS)
    )
    return best_model.transform(features_df).drop("features")
