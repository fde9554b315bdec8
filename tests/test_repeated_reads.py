"""Test how often jobs scan their large tables. All runs, valid or malformed, are synthetic."""

import re
import threading
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from railtally.models.bronze import with_route_key
from railtally.models.corridor import Corridor
from railtally.models.stops import MAX_IN_ROW_EVENTS, stop_facts
from railtally.plans import incremental
from tests.builders import changed, make_df, run
from tests.compare import assert_rows, get_physical_plan
from tests.test_data_movement import TRIP

OFF_CORRIDOR_TRIP = "A D 06:00 1; B A 07:00 1"
FIRST, SECOND = date(2023, 5, 1), date(2023, 5, 2)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every executed DataFrame, one thread at a time."""
    captured_plans = []
    explain_lock = threading.Lock()

    def patch_action(cls, method_name):
        original_action = getattr(cls, method_name)

        def action_spy(self, *args, **kwargs):
            with explain_lock:
                captured_plans.append(
                    get_physical_plan(self._df if cls is DataFrameWriter else self)
                )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, action_spy)

    for method_name in ("checkpoint", "collect", "count", "isEmpty"):
        patch_action(type(spark.range(0)), method_name)
    patch_action(DataFrameWriter, "parquet")
    return captured_plans


def scans(table_pattern, plans):
    """Count the Parquet scans in the plans whose table name matches the pattern."""
    return len(
        re.findall(
            rf"^\(\d+\) Scan parquet \S+\.{table_pattern}$", "\n".join(plans), re.M
        )
    )


def test_corridor_routes_and_stops_do_not_rescan_stored_runs(ask, plans):
    initial_runs = [run(1, TRIP), run(2, OFF_CORRIDOR_TRIP)]
    updates = [run(1, TRIP, "2023-05-02")]
    gold_df = ask("incremental_corridor_timeliness", initial_runs, run_updates=updates)
    agg_plans = [
        plan for plan in plans if "windowspecdefinition" in plan or "min_by" in plan
    ]
    assert agg_plans and scans("(?:current_runs|runs_by_train)", agg_plans) == 0
    assert 0 < scans("runs_by_train", plans) <= 5
    assert_rows(gold_df, [(1, FIRST, 2, 3), (1, SECOND, 2, 3)])


def test_malformed_runs_do_not_drop_or_add_corridor_trains(ask):
    initial_runs = [
        run(1, "KAJ D 06:00 2; KUO A 07:00 1", trainCategory=None),
        run(1, "PSL A 06:00 4; HKI A 07:00 1", "2023-05-02"),
        *[run(2, "? D 04:00 0; ? A 05:00 0;" + TRIP)] * 2,
        run(3, timeTableRows=None, version=None),
        run(4, TRIP),
        run(5, TRIP, trainCategory=None),
        run(6, timeTableRows=[None, {}]),
        run(None, TRIP),
    ]
    updates = [
        run(3, TRIP),
        run(3, TRIP),
        run(4, version=2),
        run(6, TRIP, operatorUICCode=None),
    ]
    assert_rows(
        ask("incremental_corridor_timeliness", initial_runs, run_updates=updates),
        [(1, FIRST, 2, 0), (1, SECOND, 0, 4), (2, FIRST, 2, 3), (3, FIRST, 2, 3)],
    )


def test_off_corridor_train_contributes_to_stops_with_colliding_keys(ask):
    def make_colliding_run(train, delay):
        stops = f"A D 06:00 0; B A 07:00 0; PSL A 12:00 {delay}"
        return run(train, stops, departureDate="42023-05-01", trainCategory="Cargo")

    initial_runs = [run(24, TRIP), run(34, TRIP), make_colliding_run(2, 50)]
    gold_df = ask(
        "incremental_corridor_timeliness",
        initial_runs,
        run_updates=[make_colliding_run(3, 60)],
    )
    assert_rows(gold_df, [(24, FIRST, 2, 50), (34, FIRST, 2, 60)])


def test_corridor_endpoint_with_comma_matches_stations_adjacent_only_in_route(
    spark, warehouse
):
    view = incremental.CurrentTimeliness(Corridor("A,B", "C,D"))
    stops = ";".join(f"{code} D 0{hour}:00 1" for hour, code in enumerate("AXBXCXD"))
    incremental.start_tables(warehouse, make_df(spark, [run(1, stops)]), [view])
    assert_rows(warehouse.read(view.table).select("train_id"), [(1,)])


def test_unparseable_timestamp_fails_job_even_off_corridor(spark, warehouse):
    views = [incremental.CurrentTimeliness()]
    malformed_df = make_df(
        spark, [changed(run(2, OFF_CORRIDOR_TRIP), scheduledTime={1: "noon"})]
    )
    incremental.start_tables(warehouse, make_df(spark, [run(1, TRIP)]), views)
    for step in (incremental.apply_updates, incremental.start_tables):
        with pytest.raises(Exception, match="Unreadable time"):
            step(warehouse, malformed_df, views)


def test_skips_grouping_scan_when_no_run_needs_grouping(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(_):
        rows_read.add(1)
        return True

    runs_df = with_route_key(make_df(spark, [run(1, TRIP), run(2, TRIP)])).filter(
        count_read("trainNumber")
    )
    assert len(stop_facts(runs_df, keyless=False).collect()) == 6
    assert rows_read.value == 2 * 2


def test_incremental_stop_facts_checks_each_input_for_duplicates_once(ask, plans):
    ask("incremental_stop_facts", [run(1, TRIP)], run_updates=[run(1, TRIP, version=2)])
    for source in ("train_runs", "run_updates"):
        assert (
            sum(f"{source}.parquet" in plan and "xxhash64" in plan for plan in plans)
            == 1
        )


def test_incremental_stop_facts_aggregates_without_second_duplicate_check(ask, plans):
    ask(
        "incremental_stop_facts",
        [run(1, TRIP)] * 2,
        run_updates=[run(1, TRIP, version=2)],
    )
    agg_plans = [plan for plan in plans if "min_by" in plan]
    assert len(agg_plans) == 2 and not any(
        "hashpartitioning(_digest" in plan for plan in agg_plans
    )


def test_reads_all_stored_run_fields_only_to_rewrite_partitions(ask, plans):
    initial_runs = [run(1, TRIP), run(2, TRIP), run(2, TRIP)]
    ask("incremental_stop_facts", initial_runs, run_updates=[run(1, TRIP, version=2)])
    read_schemas = re.findall(
        r"Scan parquet \S+\.current_runs\n(?:.+\n)*?ReadSchema: (.*)", "".join(plans)
    )
    assert sum("commercialTrack" in schema for schema in read_schemas) == 1


def test_update_merges_stops_with_stored_run_on_key_collision(ask):
    def make_colliding_run(train, delay, **fields):
        colliding_key_parts = {"departureDate": "2023-05-011", "operatorUICCode": 0}
        return run(train, f"A D 06:00 {delay}", **colliding_key_parts, **fields)

    initial_runs = [
        run(1, "A D 06:00 7"),
        run(2, "A D 06:00 3"),
        make_colliding_run(2, 9),
        run(3, "A D 06:00 1"),
    ]
    updates = [
        make_colliding_run(1, 2),
        make_colliding_run(2, 1, version=2),
        run(4, "A D 06:00 4"),
        make_colliding_run(4, 6),
    ]
    stops_df = ask(
        "incremental_stop_facts",
        [*initial_runs, make_colliding_run(3, 5)],
        run_updates=updates,
    )
    assert_rows(
        stops_df.select("train_id", "departure_lateness"),
        [(1, 7), (2, 3), (3, 5), (4, 6)],
    )


def test_incremental_stop_facts_handles_long_duplicate_colliding_and_null_key_runs(ask):
    def make_edge_case_runs(train):
        return [
            run(train, "A D 06:00 1;" * MAX_IN_ROW_EVENTS + "A D 07:00 4"),
            *[run(train + 1, "B D 06:00 2; ? D 07:00 9", version=None)] * 2,
            run(train * 10 + 4, "C D 06:00 3"),
            run(train, "C D 06:00 5", departureDate="42023-05-01", version=2),
            run(train + 2, timeTableRows=None),
            run(None, "D D 06:00 9"),
            run(9, f"E D 06:00 {train}", departureDate="someday", version=train),
        ]

    stops_df = ask(
        "incremental_stop_facts",
        make_edge_case_runs(1),
        run_updates=make_edge_case_runs(5),
    )
    assert_rows(
        stops_df.select("train_id", "station_name", "departure_lateness"),
        [(1, "A", 4), (2, "B", 2), (14, "C", 5)]
        + [(5, "A", 4), (6, "B", 2), (54, "C", 5), (9, "E", 5)],
    )


def test_silver_tables_share_one_duplicate_check_of_bronze(ask, plans):
    null_key_runs = [run(None, TRIP, version=version) for version in range(30)]
    ask("document_warehouse", [run(1, TRIP), run(1, TRIP), *null_key_runs])
    silver_plans = [
        plan for plan in plans if "windowspecdefinition" in plan or "min_by" in plan
    ]
    assert (scans("runs", silver_plans), scans("runs", plans)) == (3, 5)


@pytest.mark.parametrize("train", [1, None])
def test_shared_duplicate_check_still_collapses_heavily_duplicated_runs(
    ask, plans, train
):
    runs = [
        *[run(train, TRIP)] * 25,
        run(2, TRIP),
        run(2, "KAJ D 05:00 9", version=None),
    ]
    tables_df = ask("document_warehouse", runs).filter(
        "position = 1 AND table_name <> 'gold'"
    )
    assert any("partial_first(run" in plan for plan in plans)
    assert_rows(
        tables_df.select("table_name", "row_count"),
        [("bronze", 27), ("d_train", 2), ("f_stop", 6 if train else 4)],
    )


def test_null_count_reads_one_nested_field_to_distinguish_null_from_empty_arrays(
    ask, plans
):
    event_arrays = [None, None, [], [None], [{}]]
    runs = [
        run(9, TRIP),
        *(
            run(train, timeTableRows=events)
            for train, events in enumerate(event_arrays)
        ),
    ]
    nested_columns_df = ask("document_warehouse", runs).filter(
        "data_type LIKE 'array<struct%'"
    )
    (null_count_plan,) = [plan for plan in plans if "null_count" in plan]
    assert "timeTableRows:array<struct<stationUICCode:int>>" in null_count_plan
    assert "categoryCode" not in "".join(re.findall("ReadSchema: .*", null_count_plan))
    assert_rows(
        nested_columns_df.select("column_name", "row_count", "null_count"),
        [("timeTableRows", 6, 2), ("lateness_causes", 4, 0)],
    )


def test_runs_with_null_station_are_selected_before_exploding_events(spark):
    runs = [
        changed(run(1, "A D 06:00 1; B D 07:00 2"), stationShortCode={0: "", 1: "?"}),
        changed(run(2, "A D 06:00 3; ? D 07:00 4"), stationShortCode={0: ""}),
        run(3, "? A 06:00 5"),
        run(4),
        run(5, timeTableRows=None),
        run(6, timeTableRows=[None]),
    ]
    stops_df = stop_facts(with_route_key(make_df(spark, runs)))
    assert "exists(" not in get_physical_plan(stops_df)
    assert_rows(
        stops_df.select(
            F.isnull("stop_sk"),
            "station_name",
            "arrival_lateness",
            "departure_lateness",
        ),
        [
            (False, "", None, 1),
            (False, "?", None, 2),
            (False, "", None, 3),
            (True, None, 5, 4),
        ],
    )
