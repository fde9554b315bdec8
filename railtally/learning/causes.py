"""Classification of delays by cause category."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import all_not_null
from railtally.functions.events import select_indexed_events
from railtally.functions.keys import RUN_KEY
from railtally.functions.times import utc_hour
from railtally.learning.features import DEFAULT_CUTOFF, is_training
from railtally.operators.runs import current_runs
from railtally.sources.scratch import materialize

_NUM_HASHED_FEATURES = 2**11
_SMOOTHING = 0.2


def _categorical_features() -> dict[str, Column]:
    """Return categorical features for an event's context, station, train category and time."""
    event_context = F.concat_ws("/", "type", F.col("event_pos") == 0, "commercialStop")
    return {
        "situation": event_context,
        "place": F.concat_ws("/", "stationShortCode", "type"),
        "service": F.concat_ws("/", "trainCategory", event_context),
        "time_of_day": F.floor(utc_hour("scheduledTime") / 3).cast("string"),
    }


def _cause_label(causes: Column) -> Column:
    return F.get(causes, 0).categoryCode


def _extract_labelled_events(runs: DataFrame) -> DataFrame:
    """Return events of current runs whose first cause has a category, using it as the `label`."""
    fields = ["stationShortCode", "type", "commercialStop", "scheduledTime", "causes"]
    events = F.filter(
        select_indexed_events(*fields),
        lambda event: all_not_null(_cause_label(event.causes)),
    )
    feature_cols = (
        value.alias(name) for name, value in _categorical_features().items()
    )
    return (
        current_runs(runs, "trainCategory", events.alias("events"))
        .select(*RUN_KEY, "trainCategory", F.inline("events"))
        .select(
            *RUN_KEY,
            "event_pos",
            _cause_label(F.col("causes")).alias("label"),
            *feature_cols
        )
    )


def suggest_causes(runs: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Return a naive Bayes `predicted_label` for each held-out event that has a cause.

    Training counts features in a single pass. The prediction is null if no cause was recorded
    before the cutoff.
    """
    hasher = FeatureHasher(
        inputCols=list(_categorical_features()),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    events = hasher.transform(materialize(_extract_labelled_events(runs)))
    training = events.filter(is_training(cutoff))
    held_out = events.filter(~is_training(cutoff))
    output_cols = [*RUN_KEY, "event_pos", "label"]
    if training.isEmpty():
        return held_out.select(
            *output_cols, F.lit(None).cast("string").alias("predicted_label")
        )

    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(training)
    model = NaiveBayes(labelCol="class", smoothing=_SMOOTHING).fit(
        label_indexer.transform(training)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=label_indexer.labels
    )
    return label_decoder.transform(model.transform(held_out)).select(
        *output_cols, "predicted_label"
    )
