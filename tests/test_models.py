"""Tests for the core tables, using a small timetable with hand-calculated expected results."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from railtally.analytics.corridor import compute_trip_delays
from railtally.models.bronze import flat_events, with_route_key
from railtally.models.corridor import Corridor, corridor_timeliness, get_corridor_trains
from railtally.models.report import lateness_series, lateness_summary
from railtally.models.stops import stop_facts
from railtally.models.trains import train_dimension
from railtally.operators.frames import create_literal_df
from tests.builders import make_df, run
from tests.compare import assert_rows
from tests.worked_example import GOLD_ROWS, build_example_runs


@pytest.fixture(scope="module")
def bronze(spark):
    return with_route_key(make_df(spark, build_example_runs()))


def build_train_routes(spark, *runs):
    return train_dimension(with_route_key(make_df(spark, runs))).select(
        "train_category", "stop_names"
    )


def build_stop_facts(spark, *runs):
    return stop_facts(with_route_key(make_df(spark, runs)))


def test_surrogate_keys_hash_columns_without_separator(bronze):
    first_run_df = bronze.filter("trainNumber = 1 AND departureDate = '2023-05-01'")
    assert first_run_df.first().route_sk == "8ee7cd645a628d80684370dd2928cf71"
    origin_df = stop_facts(first_run_df).filter("station_name = 'KAJ'")
    assert origin_df.first().stop_sk == "6ea855769fe24306882be537e366aa0b"


def test_routes_span_all_runs_and_exclude_terminus(bronze):
    assert_rows(
        train_dimension(bronze).select("train_id", "stop_names_string", "stop_ids"),
        [
            (1, "KAJ-KUO-PSL-KAJ-KUO-PSL", [1, 2, 3, 1, 2, 3]),
            (2, "KAJ-PSL", [1, 3]),
            (3, "KAJ-PSL", [1, 3]),
            (4, "KAJ-KUO", [1, 2]),
            (5, "KAJ-PSL", [1, 3]),
            (6, "HKI-PSL", [4, 3]),
        ],
    )


def test_stops_use_scheduled_time_of_first_event(bronze):
    def make_timestamp(hour, minute):
        return datetime(2023, 5, 1, hour, minute)

    stops_df = stop_facts(bronze)
    assert stops_df.count() == 22
    is_first_day = (
        F.coalesce("arrival_schedule", "departure_schedule").cast("date")
        == "2023-05-01"
    )
    assert_rows(
        stops_df.filter(F.col("train_id").isin(1, 6) & is_first_day).select(
            "train_id",
            "station_name",
            "arrival_lateness",
            "departure_lateness",
            "arrival_schedule",
            "departure_schedule",
            "lateness_causes.categoryCode",
        ),
        [
            (1, "KAJ", None, 4, None, make_timestamp(6, 0), []),
            (1, "KUO", 6, 5, make_timestamp(8, 0), None, ["X", "X"]),
            (1, "PSL", 7, 7, make_timestamp(12, 0), None, []),
            (1, "HKI", 9, None, make_timestamp(12, 6), None, []),
            (6, "HKI", 3, 1, None, make_timestamp(10, 0), []),
            (6, "PSL", 2, 2, make_timestamp(10, 5), None, []),
        ],
    )


def test_gold_treats_other_stops_and_null_delays_as_zero(bronze):
    assert_rows(
        corridor_timeliness(stop_facts(bronze), train_dimension(bronze)), GOLD_ROWS
    )


def test_gold_supports_custom_corridor(bronze):
    cargo_corridor = Corridor(
        category="Cargo", departure_column="left", arrival_column="arrived"
    )
    gold_df = corridor_timeliness(
        stop_facts(bronze), train_dimension(bronze), cargo_corridor
    )
    assert gold_df.columns == ["train_id", "day", "left", "arrived"]
    assert_rows(gold_df, [(3, date(2023, 5, 1), 30, 30)])


def test_corridor_trips_preserve_negative_delays_nulls_and_terminus(bronze):
    assert_rows(
        compute_trip_delays(bronze).select(
            "trainNumber", "departure_delay", "arrival_delay", "cancelled"
        ),
        [
            (1, 4, 7, False),
            (1, -1, -3, False),
            (2, -2, 10, False),
            (4, 1, 1, False),
            (5, None, None, True),
        ],
    )


def create_gold_df(spark, rows):
    columns = ["train_id", "day", "KAJ_departure_timeliness", "HKI_arrival_timeliness"]
    schema = ", ".join(
        f"{name} {'date' if name == 'day' else 'bigint'}" for name in columns
    )
    return create_literal_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def test_report_summary_metrics(spark):
    assert_rows(
        lateness_summary(create_gold_df(spark, GOLD_ROWS)),
        [([1, 2, 5], 5, 2, 0.4, 0, 17, 3.4, 3)],
    )


def test_report_means_round_half_to_even(spark):
    summary = lateness_summary(
        create_gold_df(spark, [(1, None, 2, 3), (2, None, 3, 4)])
    ).first()
    assert (summary.departure_mean_rounded, summary.arrival_mean_rounded) == (2, 4)


def test_report_series_is_sorted_by_date_with_nulls_last(spark):
    series = lateness_series(
        create_gold_df(spark, [(0, None, 4, 1), *GOLD_ROWS])
    ).collect()
    assert [row.train_id for row in series] == [1, 2, 5, 1, 2, 0]
    assert {(row.departure_average, row.arrival_average) for row in series} == {
        (1.0, 3.0)
    }


def test_route_accumulates_across_category_changes(spark):
    first_run = run(
        1, "A D 06:00 0; B A 07:00 0; B D 07:01 0; C A 08:00 0", trainCategory="X"
    )
    second_run = run(
        1,
        "D D 06:00 0; E A 07:00 0; E D 07:01 0; F A 08:00 0",
        "2023-05-02",
        trainCategory="Y",
    )
    assert_rows(
        build_train_routes(spark, first_run, second_run),
        [("X", list("AB")), ("Y", list("ABDE"))],
    )


def test_odd_event_count_shifts_later_routes_to_arrival_events(spark):
    truncated_run = run(1, "A D 06:00 0; B A 07:00 0; B D 07:01 0")
    complete_run = run(
        1, "A D 06:00 0; B A 07:00 0; B D 07:01 0; C A 08:00 0", "2023-05-02"
    )
    assert_rows(
        build_train_routes(spark, truncated_run, complete_run),
        [("Long-distance", list("ABBC"))],
    )


@pytest.mark.parametrize(
    ("copies", "route"), [(2, "AB"), (3, "AAB"), (1001, "A" * 501 + "B" * 500)]
)
def test_duplicate_runs_interleave_in_route(spark, copies, route):
    runs = [run(1, "A D 06:00 0; B A 25:00 0")] * copies
    assert_rows(build_train_routes(spark, *runs), [("Long-distance", list(route))])


def test_null_station_keeps_its_position_in_route(spark):
    trains_df = train_dimension(
        with_route_key(make_df(spark, [run(1, "? D 06:00 0; B A 07:00 0")]))
    )
    assert_rows(
        trains_df.select("stop_ids", "stop_names", "stop_names_string"),
        [([99], [None], None)],
    )


def test_null_key_events_are_grouped_into_one_stop(spark):
    stops_df = build_stop_facts(
        spark, run(1, "? D 06:00 1"), run(2, "? A 07:00 2"), run(None, "KAJ A 08:00 3")
    )
    assert_rows(
        stops_df.select("stop_sk", "arrival_lateness", "departure_lateness"),
        [(None, 3, 1)],
    )


def test_null_cause_lists_are_skipped(spark):
    train_run = run(1, "A A 06:00 0; A D 06:01 0; B A 07:00 0")
    for event, causes in zip(train_run["timeTableRows"], [None, [{"id": 7}], None]):
        event["causes"] = causes
    assert_rows(
        build_stop_facts(spark, train_run).select("station_name", "lateness_causes.id"),
        [("A", [7]), ("B", [])],
    )


def test_corridor_match_requires_comma_after_origin_but_not_before_destination(spark):
    routes = [
        ["KAJ", "XPSL"],
        ["KAJPSL"],
        ["KAJ", None, "PSL"],
        ["KAJX", "PSL"],
        ["KAJ"],
        ["KAJ", "PSLX"],
    ]
    trains_df = create_literal_df(
        spark,
        [
            {"train_id": n, "train_category": "Long-distance", "stop_names": r}
            for n, r in enumerate(routes)
        ],
        "train_id bigint, train_category string, stop_names array<string>",
    )
    assert_rows(get_corridor_trains(trains_df), [(0,), (1,), (2,)])


@pytest.mark.parametrize("model", [flat_events, stop_facts, train_dimension])
def test_unparseable_scheduled_time_fails_job(spark, model):
    invalid_run = run(1, "A D 06:00 0; B A 07:00 0; B D 07:01 0; C A 08:00 0")
    invalid_run["timeTableRows"][2]["scheduledTime"] = "soon"
    with pytest.raises(PySparkException, match="Unreadable time text: 'soon'"):
        model(with_route_key(make_df(spark, [invalid_run]))).collect()
