"""Validate approximate aggregates and ML models against exact results and held-out days."""

from copy import deepcopy

import numpy as np
import pytest

from railtally.analytics.queries import approx_distinct_trains
from railtally.analytics.sketches import (
    build_daily_train_sketches,
    estimate_distinct_trains,
)
from railtally.learning import queries
from railtally.learning.anomalies import detect_anomalous_runs
from railtally.learning.causes import suggest_causes
from railtally.learning.features import DEFAULT_CUTOFF
from railtally.learning.final_delay import predict_final_delays, predict_lateness_risk
from railtally.learning.stations import cluster_profiles, forecast_late_arrivals
from railtally.portable_sql import statement
from tests.builders import make_df, run
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)


def split_at_cutoff(statement_name, data_dir):
    """Run a named SQL statement and split its rows into training and held-out sets."""
    with connect_duckdb(data_dir) as connection:
        pdf = connection.sql(statement(statement_name)).df()
    is_training = pdf.departureDate < DEFAULT_CUTOFF
    return pdf[is_training], pdf[~is_training]


def assert_matches_held_out(predicted, held_out):
    """Assert that a result equals the held-out rows, ignoring its last (prediction) column."""
    columns = list(predicted.columns[:-1])
    assert sorted(predicted[columns].values.tolist()) == sorted(
        held_out[columns].values.tolist()
    )


def mean_error(predicted, actual):
    return (predicted - actual).abs().mean(skipna=False)


@pytest.mark.parametrize("data", ["sample_data", "unruly_data"])
def test_approx_distinct_trains_is_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    with connect_duckdb(data_dir) as connection:
        exact = connection.sql(statement("exact_distinct_trains")).fetchall()
    estimates = {
        row[:2]: row[2:] for row in approx_distinct_trains(spark, data_dir).collect()
    }
    assert estimates == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05)) for row in exact
    }


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    runs_df = spark.range(200_000).selectExpr(
        "id % 150000 AS trainNumber",
        "if(id < 100000, '2023-05-01', '2023-05-02') AS departureDate",
        "array(named_struct('stationShortCode', 'PSL')) AS timeTableRows",
    )
    sketches_df = build_daily_train_sketches(runs_df)
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    weekly, overall = (
        row.trains for row in estimate_distinct_trains(sketches_df).collect()
    )
    assert weekly == overall == pytest.approx(150_000, rel=0.03)


def test_final_delay_model_beats_halfway_delay_baseline(spark, sample_data):
    pdf = queries.predict_final_arrival_delay(spark, sample_data).toPandas()
    _, held_out = split_at_cutoff("finished_runs", sample_data)
    assert_matches_held_out(pdf, held_out)
    baseline_mae = mean_error(pdf.halfway_delay, pdf.final_delay)
    assert mean_error(pdf.predicted_delay, pdf.final_delay) <= 0.95 * baseline_mae


def test_risk_model_ranks_late_runs_higher_and_is_calibrated(spark, sample_data):
    pdf = queries.predict_late_run_risk(spark, sample_data).toPandas()
    training, held_out = split_at_cutoff("finished_runs", sample_data)
    assert_matches_held_out(pdf, held_out)
    margins = np.subtract.outer(pdf.risk[pdf.late].values, pdf.risk[~pdf.late].values)
    assert (margins > 0).mean() >= 0.66
    assert ((pdf.risk - pdf.late) ** 2).mean() < (
        (training.late.mean() - pdf.late) ** 2
    ).mean()


def test_cause_classifier_beats_majority_class_baseline(spark, sample_data):
    pdf = queries.classify_delay_cause(spark, sample_data).toPandas()
    training, held_out = split_at_cutoff("labelled_events", sample_data)
    assert_matches_held_out(pdf, held_out)
    majority_label = training.label.mode()[0]
    assert (pdf.predicted_label == pdf.label).mean() >= (
        pdf.label == majority_label
    ).mean() + 0.2


def test_forecast_beats_station_mean_baseline(spark, sample_data):
    pdf = queries.forecast_station_lateness(spark, sample_data).toPandas()
    training, held_out = split_at_cutoff("station_arrivals", sample_data)
    station_means = training.groupby("stationShortCode").late_arrivals.mean()
    assert_matches_held_out(
        pdf, held_out[held_out.stationShortCode.isin(station_means.index)]
    )
    assert pdf.forecast.between(0, pdf.arrivals).all()
    baseline_mae = mean_error(
        pdf.stationShortCode.map(station_means), pdf.late_arrivals
    )
    assert mean_error(pdf.forecast, pdf.late_arrivals) < 0.9 * baseline_mae


def test_clusters_are_compact_and_independent_of_row_order(spark, sample_data):
    clustered_df = queries.cluster_station_delay_profiles(spark, sample_data)
    assert_matches_sql(
        clustered_df.drop("cluster_id"), statement("delay_profiles"), sample_data
    )
    pdf = clustered_df.toPandas()
    points = np.stack(pdf.profile)
    clusters = pdf.cluster_id.values
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.stack(
        [((points - points[clusters == c].mean(0)) ** 2).sum(1) for c in range(4)],
        axis=1,
    )
    assert (distances.argmin(1) == clusters).mean() >= 0.95
    inertia = distances[np.arange(len(points)), clusters].sum()
    assert inertia <= 0.75 * ((points - points.mean(0)) ** 2).sum()
    reclustered_df = cluster_profiles(clustered_df.drop("cluster_id").repartition(5))
    assert collect_sorted_rows(reclustered_df) == collect_sorted_rows(clustered_df)


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    profiles_df = spark.range(3).selectExpr(
        "string(id) AS stationShortCode", "array(0.5D) AS profile"
    )
    assert_rows(cluster_profiles(profiles_df).select("cluster_id"), [(0,)] * 3)


def change_delays(events):
    for event in filter(None, events):
        event["actualTime"] = None
        if event["differenceInMinutes"] is not None:
            event["differenceInMinutes"] += 17


def change_later_delays(events):
    change_delays(events[len(events) // 2 :])


def change_causes(events):
    for event in filter(None, events):
        for cause in filter(None, event["causes"] or []):
            cause["categoryCode"] = cause["categoryCode"] and "NEW"


@pytest.mark.parametrize(
    ("model", "prediction", "change"),
    [
        (predict_final_delays, "predicted_delay", change_later_delays),
        (predict_lateness_risk, "risk", change_delays),
        (forecast_late_arrivals, "forecast", change_delays),
        (suggest_causes, "predicted_label", change_causes),
    ],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, unruly_tables, model, prediction, change
):
    def collect_predictions(runs):
        result = model(make_df(spark, runs))
        return collect_sorted_rows(result.select(*result.columns[:3], prediction))

    perturbed_runs = [deepcopy(row) for row in reversed(unruly_tables["train_runs"])]
    for row in perturbed_runs:
        if (row["departureDate"] or "") >= DEFAULT_CUTOFF:
            change(row["timeTableRows"] or [])
    original = collect_predictions(unruly_tables["train_runs"])
    assert len({row[-1] for row in original}) > 1
    assert collect_predictions(perturbed_runs) == original


def test_models_use_fallbacks_without_training_data(spark):
    held_out_run = run(1, "KAJ D 06:00 4; PSL A 12:00 9")
    held_out_run["timeTableRows"][1]["causes"] = [{"categoryCode": "X"}]
    runs_df = make_df(spark, [held_out_run])
    assert_rows(predict_final_delays(runs_df).select("predicted_delay"), [(4.0,)])
    assert_rows(predict_lateness_risk(runs_df).select("risk"), [(0.5,)])
    assert_rows(suggest_causes(runs_df).select("predicted_label"), [(None,)])
    assert_rows(forecast_late_arrivals(runs_df), [])


def test_models_handle_single_training_run(spark):
    runs = [
        run(1, "KAJ D 06:00 4; PSL A 12:00 6", day)
        for day in ("2023-04-01", "2023-05-01")
    ]
    for row in runs:
        row["timeTableRows"][1]["causes"] = [{"categoryCode": "X"}]
    runs_df = make_df(spark, runs)
    assert_rows(predict_final_delays(runs_df).select("predicted_delay"), [(6.0,)])
    assert_rows(predict_lateness_risk(runs_df).select("risk"), [(1.0,)])
    assert_rows(suggest_causes(runs_df).select("predicted_label"), [("X",)])
    assert_rows(forecast_late_arrivals(runs_df).select("forecast"), [(1.0,)])


def test_anomaly_detection_uses_per_train_baseline(spark):
    def make_history(train, delays):
        timetable = "KAJ D 06:00 0; KUO A 08:00 {0}; KUO D 08:05 {0}; PSL A 12:00 1"
        return [
            run(train, timetable.format(d), f"2023-05-{n + 10}")
            for n, d in enumerate(delays)
        ]

    usually_punctual = make_history(1, [0, 1, 0, 2, 1, 0, 1, 40])
    always_late = make_history(2, [40, 41] * 4)
    erratic = make_history(3, range(0, 80, 10))
    short_history = make_history(4, [0, 90])
    unmeasured = [run(5, "KAJ D 06:00 -")]
    other_route = [run(6, "ELSE D 07:00 0", f"2023-05-1{day}") for day in range(5)]
    diverted = [run(1, "ELSE D 06:00 50"), *other_route]
    runs_df = make_df(
        spark,
        usually_punctual
        + always_late
        + erratic
        + short_history
        + unmeasured
        + diverted,
    )
    flagged_df = detect_anomalous_runs(runs_df)
    assert_rows(
        flagged_df.where("status = 'unusual'").select(
            "trainNumber",
            "departureDate",
            "worst_station",
            "worst_delay",
            "usual_delay",
        ),
        [(1, "2023-05-17", "KUO", 40, 1.0), (1, "2023-05-01", "ELSE", 50, 0.0)],
    )
    assert_rows(
        flagged_df.where("status != 'unusual'").select(
            "trainNumber", "status", "score"
        ),
        [(4, "thin_history", None), (4, "thin_history", None), (5, "unmeasured", None)],
    )
    assert (
        detect_anomalous_runs(runs_df, min_history=2)
        .where("status = 'thin_history'")
        .isEmpty()
    )
