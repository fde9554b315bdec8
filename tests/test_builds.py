"""Tests for validated builds, quarantine and incremental updates."""

from datetime import date

import pytest

from railtally.models.bronze import with_route_key
from railtally.models.tables import (
    BRONZE_RUNS,
    CORRIDOR_TIMELINESS,
    STOP_FACTS,
    TRAIN_DIMENSION,
)
from railtally.plans import incremental
from railtally.plans.build import build_checked, build_report, build_unchecked
from railtally.plans.ingest import ingest, open_project, refresh
from railtally.plans.quarantine import (
    REJECTED_RESPONSES,
    REJECTED_RUNS,
    quarantine_responses,
    quarantine_runs,
)
from railtally.plans.queries import (
    MIGRATION_SCHEMAS,
    RUN_WITH_SEATING_SCHEMA,
    migrate_bronze_schema,
)
from railtally.quality.checks import TableChecks, run_checks
from railtally.quality.dictionary import publish_dictionary
from railtally.quality.suite import BRONZE_CHECKS
from railtally.schemas import RESPONSE_SCHEMA, RUN_SCHEMA
from railtally.sources.inputs import FEED_RESPONSES
from railtally.sources.scratch import generate_unique_name
from tests.builders import add_file, make_df, make_response, responses, run
from tests.compare import (
    assert_rows,
    list_partition_files,
    off_limits,
    collect_sorted_rows,
)
from tests.stopping import interrupt_after_writes
from tests.worked_example import GOLD_ROWS, build_example_runs

ON_CORRIDOR = "KAJ D 06:00 2; PSL A 12:00 3; PSL D 12:01 3; HKI A 12:06 3"
OFF_CORRIDOR = "KAJ D 06:00 2; KUO A 12:00 3; KUO D 12:01 3; HKI A 12:06 3"


def test_checks_count_null_rows_and_distinct_invalid_values(spark):
    runs = (
        [run(1)] * 3
        + [run(None, timetableType="OTHER")] * 2
        + [run(2, timetableType=None)]
    )
    results = run_checks(with_route_key(make_df(spark, runs)), BRONZE_CHECKS)
    assert_rows(
        results.filter("NOT passed").select("column_name", "check_name", "failures"),
        [
            ("route_sk", "unique", 1),
            ("route_sk", "not_null", 2),
            ("trainNumber", "not_null", 2),
            ("timetableType", "accepted_values", 1),
        ],
    )


def test_uniqueness_check_runs_without_other_checks(spark):
    results = run_checks(spark.range(3), TableChecks("numbers", unique=["id"]))
    assert_rows(results, [("numbers", "id", "unique", 0, True)])


def test_failed_check_leaves_downstream_tables_unchanged(spark, warehouse, caplog):
    def build(runs):
        return build_report(spark, build_checked(warehouse, make_df(spark, runs)))

    row_counts = {"bronze": 8, "d_train": 6, "f_stop": 22, "gold": 5}
    assert_rows(
        build(build_example_runs()),
        [(name, "passed", count, 0) for name, count in row_counts.items()],
    )
    assert_rows(
        build([run(1, ON_CORRIDOR, trainCategory=None)]),
        [
            ("bronze", "passed", 1, 0),
            ("d_train", "failed", 1, 1),
            ("f_stop", "passed", 3, 0),
            ("gold", "skipped", None, None),
        ],
    )
    assert "not_null on d_train.train_category: 1 failures" in caplog.text
    assert_rows(warehouse.read(CORRIDOR_TIMELINESS), GOLD_ROWS)


def test_refresh_is_idempotent_and_returns_no_rows_after_failed_check(
    spark, lake, warehouse
):
    def refresh_gold(*rows):
        responses_df = responses(spark, *rows)
        gold_df, _ = refresh(
            responses_df,
            lake.folder,
            warehouse.namespace,
            warehouse_root=warehouse.root,
        )
        return gold_df

    for _ in range(2):
        assert_rows(refresh_gold(make_response(1, build_example_runs())), GOLD_ROWS)
    assert_rows(refresh_gold(make_response(2, build_example_runs() * 2)), [])
    assert warehouse.read(BRONZE_RUNS).count() == 16
    assert_rows(warehouse.read(CORRIDOR_TIMELINESS), GOLD_ROWS)


def read_in_new_session(warehouse, table):
    warehouse.spark.sql(f"DROP TABLE {warehouse.name_of(table)}")
    return warehouse.in_session(warehouse.spark.newSession()).read(table)


def test_failed_load_or_build_preserves_existing_tables(spark, tmp_path):
    lake, warehouse = open_project(spark, str(tmp_path), generate_unique_name())
    seating_df = responses(
        spark, make_response(1, [run(1, ON_CORRIDOR, seatCount=300)])
    )
    warehouse_options = {
        "namespace": warehouse.namespace,
        "warehouse_root": warehouse.root,
    }
    refresh(
        seating_df, lake.folder, schema=RUN_WITH_SEATING_SCHEMA, **warehouse_options
    )

    type_mismatch_df = responses(spark, make_response(2, [run("x")]))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ingest(type_mismatch_df, str(tmp_path), warehouse.namespace)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        refresh(type_mismatch_df, lake.folder, **warehouse_options)
    assert_rows(
        read_in_new_session(warehouse, BRONZE_RUNS).select("seatCount"), [(300,)]
    )

    with pytest.raises(Exception, match="Unreadable time"):
        build_checked(
            warehouse,
            make_df(spark, [run(2, timeTableRows=[{"scheduledTime": "noon"}])]),
        )
    assert_rows(
        read_in_new_session(warehouse, STOP_FACTS).select("train_id"), [(1,)] * 3
    )
    assert_rows(
        read_in_new_session(warehouse, TRAIN_DIMENSION).select("train_id"), [(1,)]
    )


def test_migration_keeps_last_compatible_schema(spark, tmp_path, caplog):
    events = [{"platformSector": "Ä"}, None, {}]
    body = [
        run(1, trainType="IC", seatCount=300, timeTableRows=events),
        run(2, timeTableRows=None),
    ]
    add_file(tmp_path, FEED_RESPONSES, [make_response(1, body)])

    def migrate(*schemas):
        migrated_df = migrate_bronze_schema(spark, str(tmp_path), schemas)
        return migrated_df.select("schema_no", "seatCount", "platform_sectors")

    base, seating, incompatible = MIGRATION_SCHEMAS
    assert_rows(
        migrate(base, seating, incompatible),
        [(2, 300, ["Ä", None, None]), (2, None, None)],
    )
    assert "Schema 3 does not fit" in caplog.text and "trainType" in caplog.text
    assert_rows(
        migrate(seating, incompatible, base), [(3, None, [None] * 3), (3, None, None)]
    )
    assert_rows(migrate(incompatible), [])


def test_data_dictionary_descriptions_persist_across_rebuilds(spark, warehouse):
    for runs in ([], build_example_runs() + [run(None)]):
        build_unchecked(warehouse, make_df(spark, runs))
    read_in_new_session(warehouse, STOP_FACTS)
    entries = {row[:2]: row for row in publish_dictionary(warehouse).collect()}

    assert all(
        row.table_description and row.column_description for row in entries.values()
    )
    assert (
        len({(row.table_name, row.column_description) for row in entries.values()})
        == 37
    )
    metadata = {key: (*row[2:4], *row[6:]) for key, row in entries.items()}
    assert metadata["bronze", "route_sk"] == (
        1,
        "string",
        [],
        ["not_null", "unique"],
        9,
        1,
    )
    assert metadata["d_train", "timetable_type"][2:] == (
        ["bronze"],
        ["accepted_values"],
        6,
        0,
    )
    assert metadata["gold", "day"] == (
        2,
        "date",
        ["d_train", "f_stop"],
        ["not_null"],
        5,
        0,
    )


def test_key_collision_quarantines_run_with_malformed_date(spark, warehouse):
    colliding_run = run(2, departureDate="42023-04-17")
    unique_run = run(3, departureDate="42023-04-17")
    quarantine_runs(
        warehouse,
        make_df(
            spark, [colliding_run, colliding_run, run(24, day="2023-04-17"), unique_run]
        ),
    )
    assert_rows(warehouse.read(BRONZE_RUNS).select("trainNumber"), [(24,), (3,)])
    assert_rows(
        warehouse.read(REJECTED_RUNS).select("verdict"), [("key_clash",), ("repeat",)]
    )


def test_quarantine_writes_both_tables_before_raising_on_failed_check(spark, warehouse):
    strict_checks = TableChecks("bronze", not_null=["trainType"])
    with pytest.raises(RuntimeError, match="not_null on trainType"):
        quarantine_runs(warehouse, make_df(spark, [run(1), run(None)]), strict_checks)
    assert [
        warehouse.read(table).count() for table in (BRONZE_RUNS, REJECTED_RUNS)
    ] == [1, 1]


def test_every_run_is_written_unchanged_to_bronze_or_quarantine(spark, warehouse):
    invalid_runs = [
        run(None),
        run(8, operatorShortCode=None),
        run(9, timetableType="x"),
        run(7, version=0),
    ]
    runs_df = make_df(spark, build_example_runs() * 2 + invalid_runs)
    outcome = quarantine_runs(warehouse, runs_df)
    assert (outcome.status, outcome.row_count, len(outcome.checks)) == ("passed", 8, 6)
    stored_dfs = [
        warehouse.read(table).select(*RUN_SCHEMA.names)
        for table in (BRONZE_RUNS, REJECTED_RUNS)
    ]
    assert collect_sorted_rows(
        stored_dfs[0].union(stored_dfs[1])
    ) == collect_sorted_rows(runs_df)


def test_rejected_responses_are_deduplicated_and_stored_unchanged(spark, warehouse):
    truncated = make_response(2, '[{"trainNumber":\n')
    for _ in range(2):
        quarantine_responses(
            warehouse,
            responses(spark, make_response(1, [run(1)]), truncated, truncated),
        )
    stored_df = warehouse.read(REJECTED_RESPONSES).select(
        *RESPONSE_SCHEMA.names, "verdict"
    )
    assert_rows(stored_df, [(*truncated.values(), "malformed")])


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3, 4])
def test_retry_after_interruption_updates_all_tables(
    spark, warehouse, writes_before_stop
):
    derived_tables = [incremental.CurrentStops(), incremental.CurrentTimeliness()]
    initial_runs = [
        run(1, ON_CORRIDOR),
        run(2, OFF_CORRIDOR),
        run(3, ON_CORRIDOR, "2023-04-30"),
    ]
    incremental.start_tables(warehouse, make_df(spark, initial_runs), derived_tables)
    files_before = list_partition_files(warehouse.folder, "2023-04-30")

    off_corridor_run = run(1, OFF_CORRIDOR, version=2)
    on_corridor_run = run(2, ON_CORRIDOR, "2023-05-02")
    updates_df = make_df(
        spark, [off_corridor_run, on_corridor_run, run(3, OFF_CORRIDOR, "2023-04-30")]
    )
    with pytest.raises(InterruptedError):
        incremental.apply_updates(
            interrupt_after_writes(warehouse, writes_before_stop),
            updates_df,
            derived_tables,
        )
    incremental.apply_updates(warehouse, updates_df, derived_tables)

    assert_rows(
        warehouse.read(incremental.CURRENT_TIMELINESS).drop("train_bucket"),
        [
            (2, date(2023, 5, 1), 2, 0),
            (2, date(2023, 5, 2), 2, 3),
            (3, date(2023, 4, 30), 2, 3),
        ],
    )
    stops_df = warehouse.read(incremental.CURRENT_STOPS)
    assert stops_df.count() == 12
    assert_rows(
        stops_df.filter("train_id = 1").select("station_name"),
        [("KAJ",), ("KUO",), ("HKI",)],
    )
    assert list_partition_files(warehouse.folder, "2023-04-30") == files_before


def test_update_does_not_read_or_rewrite_unaffected_partitions(spark, warehouse):
    derived_tables = [
        incremental.CurrentStops(),
        incremental.CurrentTimeliness(buckets=64),
    ]
    initial_runs = [
        run(1, ON_CORRIDOR, "2023-04-30"),
        run(2, ON_CORRIDOR, "2023-04-30"),
    ]
    incremental.start_tables(warehouse, make_df(spark, initial_runs), derived_tables)
    gold_table = incremental.CURRENT_TIMELINESS
    other_bucket = (
        warehouse.read(gold_table).filter("train_id = 2").first().train_bucket
    )
    with off_limits(warehouse.folder, "2023-04-30", other_bucket):
        incremental.apply_updates(
            warehouse, make_df(spark, [run(1, ON_CORRIDOR)]), derived_tables
        )
    assert_rows(warehouse.read(gold_table).select("train_id"), [(1,), (1,), (2,)])


def test_incremental_update_matches_full_rebuild_on_key_collision(spark, warehouse):
    view = incremental.CurrentTimeliness()
    valid_run = run(24, ON_CORRIDOR)
    incremental.start_tables(warehouse, make_df(spark, [valid_run]), [view])
    # This run's keys collide with train 24's: it replaces the KAJ stop and raises the PSL delay.
    colliding_run = run(
        2, "KAJ D 06:00 9; A A 07:00 0; PSL A 12:00 50", departureDate="42023-05-01"
    )
    for update in (colliding_run, run(24, ON_CORRIDOR, "2023-05-02")):
        incremental.apply_updates(warehouse, make_df(spark, [update]), [view])
    first_day = date(2023, 5, 1)
    second_day = date(2023, 5, 2)
    expected = [(2, first_day, 9, 0), (24, first_day, 0, 50), (24, second_day, 2, 3)]
    assert_rows(warehouse.read(view.table).drop("train_bucket"), expected)
    view.rebuild(warehouse, warehouse.read(incremental.CURRENT_RUNS))
    assert_rows(warehouse.read(view.table).drop("train_bucket"), expected)


def test_new_derived_table_is_backfilled(spark, warehouse):
    incremental.start_tables(warehouse, make_df(spark, [run(1, "A D 06:00 0")]))
    updates_df = make_df(spark, [run(2, "B D 06:00 0")])
    incremental.apply_updates(warehouse, updates_df, [incremental.CurrentStops()])
    assert_rows(
        warehouse.read(incremental.CURRENT_STOPS).select("train_id"), [(1,), (2,)]
    )


def test_upsert_result_is_independent_of_batch_order(spark, warehouse):
    batches = [
        [run(1, version=2), run(2, version=None)],
        [run(1, version=3), run(2, version=0)],
    ]
    for ordered_batches in (batches, batches[::-1]):
        incremental.start_tables(warehouse, make_df(spark, [run(1), run(3)]))
        for batch in ordered_batches:
            incremental.apply_updates(warehouse, make_df(spark, batch))
        assert_rows(
            warehouse.read(incremental.CURRENT_RUNS).select(
                "trainNumber", "version", "outcome"
            ),
            [(1, 3, "updated"), (2, 0, "inserted"), (3, 1, "kept")],
        )
