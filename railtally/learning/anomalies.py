"""Anomaly detection for runs whose delay profile deviates from their train's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import all_not_null
from railtally.functions.keys import RUN_KEY
from railtally.operators.joins import join_skew_aware
from railtally.operators.runs import get_current_events
from railtally.sources.scratch import materialize

MIN_HISTORY = 5
MIN_SCORE = 10.0

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Delays have one-minute resolution, so a smaller scale is not meaningful.
_MIN_SCALE = 1.0


def compute_delay_profile_deviations(
    runs: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Compute each measured run's mean absolute deviation from baseline and its most deviant event.

    The baseline is the train's median delay per station and event type. With fewer than
    `min_history` observations, as on a diversion, it falls back to the median across all trains
    for that station and event type.
    """
    station_keys = ["stationShortCode", "type"]
    delay = F.col("differenceInMinutes")
    train_keys = ["trainNumber", *station_keys]
    events = get_current_events(runs, [*station_keys, "differenceInMinutes"]).filter(
        all_not_null(*train_keys, delay)
    )
    train_medians = (
        events.groupBy(*train_keys)
        .agg(F.median(delay).alias("train_delay"), F.count("*").alias("history"))
        .filter(F.col("history") >= min_history)
    )
    station_medians = events.groupBy(*station_keys).agg(
        F.median(delay).alias("place_delay")
    )
    abs_deviation = F.abs(delay - F.col("usual_delay"))
    event_details = F.struct(
        F.col("stationShortCode").alias("worst_station"),
        delay.alias("worst_delay"),
        "usual_delay",
    )
    return (
        join_skew_aware(
            join_skew_aware(events, train_medians, train_keys, "left"),
            station_medians,
            station_keys,
        )
        .withColumn("usual_delay", F.coalesce("train_delay", "place_delay"))
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("events"),
            F.avg(abs_deviation).alias("deviation"),
            F.max_by(event_details, F.struct(abs_deviation, -F.col("event_pos"))).alias(
                "worst"
            ),
        )
        .select(*RUN_KEY, "events", "deviation", "worst.*")
    )


def detect_anomalous_runs(
    runs: DataFrame, min_score: float = MIN_SCORE, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Return current runs that are anomalous or cannot be scored, with the reason in `status`.

    A run is `unusual` if its deviation has a per-train robust z-score of at least `min_score`.
    Using the median and IQR keeps outliers from shifting the baseline, and a train is not flagged
    just for being consistently late or erratic. Runs that cannot be scored are `unmeasured`, or
    `thin_history` if their train has fewer than `min_history` measured runs.
    """
    deviations = materialize(compute_delay_profile_deviations(runs, min_history))
    quartiles = F.percentile("deviation", [0.25, 0.5, 0.75])
    scale = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(_MIN_SCALE)
    )
    train_stats = deviations.groupBy("trainNumber").agg(
        quartiles[1].alias("usual_deviation"),
        F.when(F.count("*") >= min_history, scale).alias("spread"),
    )
    scored = (
        join_skew_aware(deviations, train_stats, ["trainNumber"])
        .withColumn(
            "score", (F.col("deviation") - F.col("usual_deviation")) / F.col("spread")
        )
        .drop("spread")
    )
    status = (
        F.when(F.col("deviation").isNull(), "unmeasured")
        .when(F.col("score").isNull(), "thin_history")
        .when(F.col("score") >= min_score, "unusual")
    )
    run_keys = runs.select(*RUN_KEY).filter(all_not_null(*RUN_KEY)).distinct()
    classified = run_keys.join(scored, list(RUN_KEY), "left").withColumn(
        "status", status
    )
    return classified.filter(all_not_null("status"))
