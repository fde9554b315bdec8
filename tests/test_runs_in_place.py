"""Test that jobs avoid shuffling full runs and exploding their events. All runs are synthetic."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from railtally.plans.build import write_bronze, write_stop_facts
from tests.builders import changed, make_df, run
from tests.compare import assert_rows, get_physical_plan
from tests.test_data_movement import TRIP, get_main_path_shuffles

HIGH_VOLUME_RUNS = [run(train, TRIP) for train in range(2_100)]


@pytest.fixture
def plan_behind(monkeypatch):
    """Return a function that looks up the physical plan of the first write to a named table."""
    original_write = DataFrameWriter.parquet
    writes = []

    def write_spy(writer, path, *args, **kwargs):
        writes.append((path, writer._df))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return lambda name: get_physical_plan(
        next(df for path, df in writes if f"/{name}/" in path)
    )


def create_interleaved_runs_df(spark, days, trains, tasks):
    """Create one run per train per day, with every date present in each Spark partition."""
    dates = (str(date(2023, 1, 1) + timedelta(offset)) for offset in range(days))
    daily_df = make_df(spark, [run(0, "KAJ D 06:00 2", day) for day in dates]).drop(
        "trainNumber"
    )
    return (
        spark.range(0, trains, 1, tasks)
        .toDF("trainNumber")
        .crossJoin(F.broadcast(daily_df))
    )


def test_adhoc_sql_writes_runs_without_shuffle(ask, plan_behind):
    stations_df = ask("adhoc_sql_on_layers", HIGH_VOLUME_RUNS).select(
        "station_name", "corridor_stops"
    )
    assert get_main_path_shuffles(plan_behind("runs")) == 0
    assert_rows(stations_df, [("KAJ", 2_100), ("PSL", 2_100), ("HKI", 2_100)])


def test_sparse_runs_are_compacted_into_one_file_per_day(spark, warehouse):
    bronze_df = write_bronze(
        warehouse, create_interleaved_runs_df(spark, days=5, trains=40, tasks=4)
    )
    assert (bronze_df.count(), len(bronze_df.inputFiles())) == (200, 5)


def test_data_dictionary_numbers_routes_without_exploding_events(ask, plan_behind):
    dictionary_df = ask("document_warehouse", HIGH_VOLUME_RUNS[:3]).filter(
        "column_name = 'stop_names'"
    )
    plan = plan_behind("d_train")
    assert "posexplode" not in plan and plan.count("windowspecdefinition") == 1
    assert_rows(dictionary_df.select("row_count", "null_count"), [(3, 0)])


def test_task_writes_in_batches_when_dates_exceed_open_file_limit(
    spark, warehouse, plan_behind
):
    runs_df = create_interleaved_runs_df(spark, days=40, trains=1_000, tasks=1)
    bronze_df = write_bronze(
        warehouse, runs_df.replace("2023-01-07", "someday", "departureDate")
    )
    plan = plan_behind("runs")
    assert get_main_path_shuffles(plan) == 0 and "Union" in plan
    assert_rows(bronze_df.groupBy("run_date").count().select("count"), [(1_000,)] * 40)
    assert write_stop_facts(warehouse, bronze_df).count() == 40_000


@pytest.mark.parametrize("copies", [1, 21])
def test_gold_detects_heavily_duplicated_runs_by_hash(
    spark, ask, plan_behind, monkeypatch, copies
):
    df_class, checked_dfs = type(spark.range(0)), []
    original_is_empty = df_class.isEmpty

    def is_empty_spy(df):
        checked_dfs.append(df)
        return original_is_empty(df)

    monkeypatch.setattr(df_class, "isEmpty", is_empty_spy)
    overnight_run = run(1, "KAJ D 23:00 2; PSL D 24:01 3; PSL A 23:59 4; HKI A 24:06 3")
    gold_df = ask(
        "build_corridor_timeliness",
        [overnight_run] + [run(2, "KUO D 06:00 9")] * copies,
    )
    (duplicates_df,) = checked_dfs
    assert "xxhash64" in get_physical_plan(
        duplicates_df
    ) and "posexplode" not in plan_behind("d_train")
    assert_rows(gold_df, [(1, date(2023, 5, 1), 2, 0), (1, date(2023, 5, 2), 0, 4)])


def test_initial_load_of_high_volume_day_avoids_shuffle(ask, plan_behind):
    initial_runs = [*HIGH_VOLUME_RUNS, run(1, version=5), run(2, TRIP), run(None)]
    updates = [run(0, version=2), run(1, version=4), run(-1)]
    runs_df = ask("upsert_run_versions", initial_runs, run_updates=updates)
    assert get_main_path_shuffles(plan_behind("current_runs")) == 0
    assert_rows(
        runs_df.select("trainNumber", "version", "outcome"),
        [(-1, 1, "inserted"), (0, 2, "updated"), (1, 5, "kept")]
        + [(train, 1, "kept") for train in range(2, 2_100)],
    )


def test_corridor_delay_causes_builds_routes_from_short_codes_only(
    spark, ask, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    run_with_cause = changed(run(1, TRIP), causes={1: [{"categoryCode": "X"}]})
    causes_df = ask("corridor_delay_causes", [run_with_cause, run(2, TRIP)])
    (read_schema,) = re.findall(r"ReadSchema: .*timeTableRows:(.*)", "\n".join(plans))
    assert "stationShortCode" in read_schema and "stationUICCode" not in read_schema
    assert_rows(causes_df, [("PSL", "X", 1, 1, 3.0, 3)])
