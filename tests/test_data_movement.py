"""Tests for the number of shuffles on each job's main data path. All runs are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from railtally.models.bronze import with_route_key
from railtally.models.stops import MAX_IN_ROW_EVENTS, stop_facts
from railtally.operators.joins import flag_possible_duplicates
from railtally.quality.checks import TableChecks, run_checks
from railtally.sources.partitions import MAX_OPEN_FILES
from railtally.sources.warehouse import Table
from railtally.streaming.feed import LiveBronze
from tests.builders import add_file, changed, make_df, make_response, run
from tests.compare import assert_rows, get_physical_plan

TRIP = "KAJ D 06:00 2; PSL A 12:00 3; PSL D 12:01 3; HKI A 12:06 3"
RUNS = [run(1, TRIP), run(2, TRIP), run(2, TRIP), run(2, "KAJ D 06:00 9", version=0)]


def get_main_path_shuffles(plan):
    """Count the shuffles between the plan's root and its first scan, the path most rows take."""
    return len(re.findall(r"\bExchange", plan.split("Scan")[0]))


@pytest.fixture
def shuffles_before(monkeypatch):
    """Return a function that counts main-path shuffles in the first write to a named table."""
    original_parquet = DataFrameWriter.parquet
    writes = []

    def record_write(writer, path, *args, **options):
        writes.append((path, writer._df))
        original_parquet(writer, path, *args, **options)

    def count_shuffles(name):
        return get_main_path_shuffles(
            get_physical_plan(next(df for path, df in writes if f"/{name}/" in path))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return count_shuffles


def test_current_stops_are_written_without_shuffle(ask, shuffles_before):
    stops_df = ask(
        "incremental_stop_facts", RUNS, run_updates=[run(1, "KAJ D 06:00 5", version=2)]
    )
    assert shuffles_before("current_stops") == 0
    assert_rows(
        stops_df.select("train_id", "station_name", "departure_lateness"),
        [(1, "KAJ", 5), (2, "KAJ", 2), (2, "PSL", 3), (2, "HKI", None)],
    )


def test_all_duplicates_are_flagged_even_when_limit_is_exceeded(spark):
    keys_df = spark.range(1_500).select(F.nullifzero(F.col("id") % 1_000).alias("key"))
    is_duplicate = F.zeroifnull("key") < 500
    assert (
        flag_possible_duplicates(keys_df, ["key"])
        .filter(F.col("may_repeat") != is_duplicate)
        .isEmpty()
    )
    over_limit_df = flag_possible_duplicates(keys_df, ["key"], limit=1)
    assert_rows(
        over_limit_df.agg(
            F.count("*"), F.count_if(is_duplicate & ~over_limit_df.may_repeat)
        ),
        [(1_500, 0)],
    )


def test_stops_are_unique_for_single_long_duplicate_and_null_key_runs(spark):
    long_run = run(3, "A D 06:00 1;" * MAX_IN_ROW_EVENTS + "A D 07:00 4")
    runs = [
        *RUNS,
        long_run,
        run(4, "A D 06:00 1; ? D 07:00 7"),
        run(None, "A D 06:00 8"),
    ]
    stops_df = stop_facts(with_route_key(make_df(spark, runs))).filter(
        "departure_lateness IS NOT NULL"
    )
    assert_rows(
        stops_df.select("train_id", "station_name", "departure_lateness"),
        [(1, "KAJ", 2), (1, "PSL", 3), (2, "KAJ", 9), (2, "PSL", 3)]
        + [(3, "A", 4), (4, "A", 1), (4, None, 8)],
    )


def test_unsorted_write_handles_partitions_above_open_file_limit_and_preserves_conf(
    spark, warehouse
):
    original_conf = spark.conf.getAll
    num_buckets = MAX_OPEN_FILES + 3
    df = spark.range(0, 100, 1, 1).withColumn("bucket", F.col("id") % num_buckets)
    stored_df = warehouse.replace(
        Table("silver", "numbers", "bucket"), df, arranged=True
    )
    assert_rows(stored_df, [(number, number % num_buckets) for number in range(100)])
    assert spark.conf.getAll == original_conf


def test_runs_by_train_log_is_initialized_without_shuffle(ask, shuffles_before):
    gold_df = ask(
        "incremental_corridor_timeliness", RUNS, run_updates=[run(1, version=2)]
    )
    assert shuffles_before("runs_by_train") == 0
    assert_rows(gold_df.drop("day"), [(2, 2, 3)])


def test_uniqueness_check_prefilters_by_hash_and_returns_exact_count(spark):
    names_df = spark.range(30).select(
        F.nullifzero(F.col("id") % 25).cast("string").alias("name")
    )
    results = run_checks(names_df, TableChecks("names", unique=["name"]))
    assert "hashpartitioning(_digest" in get_physical_plan(results)
    assert_rows(results, [("names", "name", "unique", 4, False)])


def test_adhoc_sql_writes_stop_facts_without_shuffle(ask, shuffles_before):
    stations_df = ask("adhoc_sql_on_layers", RUNS).select(
        "station_name", "stops", "trains"
    )
    assert shuffles_before("f_stop") == 0
    assert_rows(stations_df, [("KAJ", 2, 2), ("PSL", 2, 2), ("HKI", 2, 2)])


def test_data_dictionary_build_writes_stop_facts_without_shuffle(ask, shuffles_before):
    keys_df = ask("document_warehouse", RUNS).filter(
        F.col("column_name").endswith("_sk")
    )
    assert shuffles_before("f_stop") == 0
    assert_rows(
        keys_df.select("table_name", "row_count"), [("bronze", 4), ("f_stop", 6)]
    )


def test_stop_facts_are_written_without_shuffle_and_merge_versions(
    ask, shuffles_before
):
    origins_df = ask("build_stop_facts", RUNS).filter("station_name = 'KAJ'")
    assert shuffles_before("f_stop") == 0
    assert_rows(origins_df.select("train_id", "departure_lateness"), [(1, 2), (2, 9)])


def test_gold_build_writes_stop_facts_without_shuffle(ask, shuffles_before):
    gold_df = ask("build_corridor_timeliness", [run(1, TRIP), run(2, "KAJ D 06:00 9")])
    assert shuffles_before("f_stop") == 0
    assert_rows(gold_df.drop("day"), [(1, 2, 3)])


def test_single_version_runs_are_shuffled_only_to_partition_by_day(
    ask, shuffles_before
):
    runs_df = ask(
        "upsert_run_versions", RUNS, run_updates=[run(1, version=2), run(3), run(3)]
    )
    assert shuffles_before("current_runs") == 1
    assert_rows(
        runs_df.select("trainNumber", "version", "outcome"),
        [(1, 2, "updated"), (2, 1, "kept"), (3, 1, "inserted")],
    )


def test_corridor_causes_are_shuffled_only_for_aggregation(ask):
    run_with_causes = changed(
        run(1, TRIP), causes={1: [{"categoryCode": "X"}], 2: [{"categoryCode": "X"}]}
    )
    causes_df = ask("corridor_delay_causes", [run_with_causes, run(2, TRIP)])
    assert get_main_path_shuffles(get_physical_plan(causes_df)) == 2
    assert_rows(causes_df, [("PSL", "X", 1, 1, 3.0, 3)])


def test_response_batch_is_not_cached_and_supports_column_pruning(
    spark, warehouse, tmp_path
):
    plans = []

    class LiveBronzeSpy(LiveBronze):
        def apply(self, warehouse, batch, batch_id):
            plans.append(get_physical_plan(batch.select("verdict")))
            super().apply(warehouse, batch, batch_id)

    job = LiveBronzeSpy()
    add_file(tmp_path, job.source, [make_response(1, RUNS), make_response(2, None)])
    assert job.catch_up(
        warehouse, job.source.stream(spark, str(tmp_path))
    ).count() == len(RUNS)
    (plan,) = plans
    assert (
        "InMemoryRelation" not in plan and "ReadSchema: struct<verdict:string>" in plan
    )
    assert spark.read.parquet(f"{warehouse.folder}/batches/*").isEmpty()
