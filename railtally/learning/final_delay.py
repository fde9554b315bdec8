"""Final-station predictions: lateness risk before departure and delay from the halfway point."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import last_element, array_size_or_zero, all_not_null
from railtally.functions.events import final_delay, is_late
from railtally.functions.keys import RUN_KEY
from railtally.learning.features import (
    DEFAULT_CUTOFF,
    PREDICTION_DIGITS,
    clip,
    feature_vector,
    is_training,
    weekday_flags,
    with_target_encodings,
)
from railtally.operators.runs import current_runs
from railtally.sources.scratch import materialize

# A new train has no history, so its predictions rely on the route and operator encodings.
_TARGET_ENCODINGS = {
    "train_record": (["trainNumber"], 5),
    "route_record": (["origin", "terminus"], 15),
    "operator_record": (["operatorUICCode"], 20),
}
_REG_PARAM = 0.01


def _get_finished_runs(runs: DataFrame) -> DataFrame:
    stations = F.col("timeTableRows.stationShortCode")
    delays = F.col("timeTableRows.differenceInMinutes")
    first_half = F.slice(delays, 1, F.shiftright(array_size_or_zero(delays), 1))
    run_summaries = current_runs(
        runs,
        F.get(stations, 0).alias("origin"),
        last_element(stations).alias("terminus"),
        array_size_or_zero(stations).alias("events"),
        F.zeroifnull(last_element(F.array_compact(first_half))).alias("halfway_delay"),
        final_delay(),
    )
    return materialize(run_summaries.filter(all_not_null("final_delay")))


def _build_examples(
    runs: DataFrame,
    cutoff: str,
    encoding_target: Column,
    label: Column,
    *extra_features: Column
) -> DataFrame:
    """Build `label` and `features` for finished runs, with encodings of `encoding_target`."""
    features = feature_vector(
        *_TARGET_ENCODINGS, *weekday_flags(), F.log("events"), *extra_features
    )
    return materialize(
        with_target_encodings(
            _get_finished_runs(runs), cutoff, encoding_target, _TARGET_ENCODINGS
        ).select(
            *RUN_KEY,
            "halfway_delay",
            "final_delay",
            features.alias("features"),
            label.cast("double").alias("label"),
        )
    )


def predict_final_delays(runs: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Return each held-out run's `predicted_delay` at the final station, based on its first half.

    A ridge regression models the change in delay over the second half. The change is clipped for
    training because rare incidents are unpredictable and would bias every prediction upwards.
    """
    halfway_delay = F.col("halfway_delay")
    delay_change = clip(F.col("final_delay") - halfway_delay, -4, 4)
    earliness = clip(halfway_delay, -10, 0)
    lateness = clip(halfway_delay, 0, 15)
    examples = _build_examples(
        runs, cutoff, delay_change, delay_change, earliness, lateness
    )
    training = examples.filter(is_training(cutoff))
    held_out = examples.filter(~is_training(cutoff))
    if training.isEmpty():
        scored = held_out.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(training)
        scored = model.transform(held_out)
    predicted = F.round(halfway_delay + F.col("prediction"), PREDICTION_DIGITS)
    return scored.select(
        *RUN_KEY, halfway_delay, "final_delay", predicted.alias("predicted_delay")
    )


def predict_lateness_risk(runs: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the probability (`risk`) that each held-out run reaches its final station late.

    The logistic regression uses only features known before departure. Target encodings use the
    delay in minutes, which is more informative than the binary label.
    """
    late = is_late("final_delay")
    examples = _build_examples(runs, cutoff, clip("final_delay", -2, 10), late)
    training = examples.filter(is_training(cutoff))
    held_out = examples.filter(~is_training(cutoff))
    if training.isEmpty():
        scored = held_out.withColumn("risk", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=_REG_PARAM, family="binomial").fit(training)
        scored = model.transform(held_out).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select(
        *RUN_KEY, late.alias("late"), F.round("risk", PREDICTION_DIGITS).alias("risk")
    )
