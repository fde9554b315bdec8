"""Test the physical plan properties that determine whether a job scales to large datasets."""

import re

import pytest

from railtally.catalogue import discover_queries
from railtally.functions.events import final_delay
from railtally.models.bronze import with_route_key
from railtally.models.corridor import corridor_timeliness
from railtally.models.stops import stop_facts, build_stop_facts_from_unique_runs
from railtally.models.tables import BRONZE_RUNS, STOP_FACTS, TRAIN_DIMENSION
from railtally.models.trains import build_route_summaries, train_dimension
from railtally.operators.runs import current_runs
from railtally.plans.build import write_bronze, write_silver
from railtally.schemas import EVENT_SCHEMA
from railtally.sources.inputs import TRAIN_RUNS
from railtally.sources.partitions import filter_partitions
from railtally.sources.scratch import materialize_as_parquet
from tests.builders import make_df
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.worked_example import GOLD_ROWS, build_example_runs

LAZY_QUERIES = [
    "corridor_delay_split",
    "stops_with_train_dimension",
    "timetable_shape_audit",
    "station_pair_punctuality",
    "station_delay_percentiles",
    "track_occupancy_conflicts",
    "peak_trains_in_motion",
    "missed_connections",
    "approx_delay_hotspots",
    "late_streaks",
]


@pytest.fixture
def runs(spark, sample_data):
    return TRAIN_RUNS.read(spark, sample_data)


def get_scanned_event_fields(df):
    read_schemas = re.findall(
        r"ReadSchema: .*timeTableRows:array(.*)", get_physical_plan(df)
    )
    return {
        name
        for name in EVENT_SCHEMA.names
        if any(re.search(f"[<,]{name}:", schema) for schema in read_schemas)
    }


def test_scans_prune_unused_event_fields(runs):
    route_fields = {"scheduledTime", "stationUICCode", "stationShortCode"}
    assert (
        get_scanned_event_fields(train_dimension(with_route_key(runs))) == route_fields
    )
    stop_fields = route_fields | {"type", "actualTime", "differenceInMinutes", "causes"}
    assert get_scanned_event_fields(stop_facts(with_route_key(runs))) == stop_fields
    assert get_scanned_event_fields(current_runs(runs, final_delay())) == {
        "type",
        "differenceInMinutes",
    }


def test_versions_are_partially_aggregated_before_single_shuffle(runs):
    plan = get_physical_plan(current_runs(runs, final_delay()))
    assert "partial_max_by" in plan
    assert plan.count("hashpartitioning") == 1


def test_date_filter_prunes_partitions(spark, warehouse):
    bronze_df = write_bronze(warehouse, make_df(spark, build_example_runs()))
    plan = get_physical_plan(
        filter_partitions(bronze_df, BRONZE_RUNS.partition, ["2023-05-02"])
    )
    assert re.search(r"PartitionFilters: .*run_date.* = 2023-05-02", plan)
    assert "run_date=2023-05-01" not in plan


def test_gold_filters_to_corridor_trains_before_aggregation_and_shuffle(
    spark, warehouse
):
    write_silver(warehouse, with_route_key(make_df(spark, build_example_runs())))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    silver_dfs = map(warehouse.in_session(session).read, (STOP_FACTS, TRAIN_DIMENSION))
    gold_df = corridor_timeliness(*silver_dfs)
    operators = re.findall(
        r"HashAggregate| Exchange|\w+Join \w+",
        get_physical_plan(gold_df).split("\n\n")[0],
    )
    assert operators == [
        "HashAggregate",
        " Exchange",
        "HashAggregate",
        "BroadcastHashJoin LeftSemi",
    ]
    assert_rows(gold_df, GOLD_ROWS)


def test_route_summaries_exclude_station_arrays_from_shuffle_by_train(runs):
    plan = get_physical_plan(
        build_route_summaries(with_route_key(runs), longest_code=3)
    )
    (shuffle_input,) = re.findall(
        r"Input .*\nArguments: hashpartitioning\(trainNumber#\d+L, \d", plan
    )
    assert "ends#" in shuffle_input and not re.search(
        "(stops|ids|names)#", shuffle_input
    )


def test_unique_runs_produce_same_stop_facts_and_shuffle_only_null_key_events(
    spark, unruly_data
):
    bronze_df = with_route_key(TRAIN_RUNS.read(spark, unruly_data)).dropna(
        subset="route_sk"
    )
    unique_runs_df = materialize_as_parquet(bronze_df.dropDuplicates(["route_sk"]))
    stops_df = build_stop_facts_from_unique_runs(unique_runs_df)
    keyed_branch = [
        line
        for line in get_physical_plan(stops_df).splitlines()
        if line.lstrip().startswith(":")
    ]
    assert "Generate" in str(keyed_branch) and "Exchange" not in str(keyed_branch)
    assert collect_sorted_rows(stops_df) == collect_sorted_rows(
        stop_facts(unique_runs_df)
    )


def test_null_key_events_can_be_filtered_before_cause_aggregation(runs):
    plan = get_physical_plan(stop_facts(with_route_key(runs), keyless=False))
    assert re.search(
        r"isnotnull\(event#\d+.stationShortCode\).*partial_collect_list", plan, re.S
    )


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, sample_data, name
):
    plan = get_physical_plan(discover_queries()[name](spark, sample_data))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan)
