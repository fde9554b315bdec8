"""Test warehouse table discovery, partial updates and recovery from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from railtally.models.queries import preview_unsaved_runs
from railtally.operators.frames import create_literal_df, with_json_string
from railtally.sources.inputs import TRAIN_RUNS
from railtally.sources.partitions import Scope
from railtally.sources.scratch import get_shared_folder
from railtally.sources.warehouse import Table, Warehouse
from tests.compare import assert_rows, list_partition_files

NOTES = Table("silver", "notes", partition="bucket")
INITIAL_ROWS = [("a", 1, 1), (None, 2, 1), ("b", 3, 2), ("c", 4, None)]


def notes(spark, *rows):
    records = [dict(zip(["key", "value", "bucket"], row)) for row in rows]
    return create_literal_df(spark, records, "key string, value int, bucket int")


def groups(spark, *rows):
    return Scope.of(
        notes(spark, *((key, 0, bucket) for key, bucket in rows)), "bucket", ["key"]
    )


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(NOTES, notes(spark, *INITIAL_ROWS))
    return warehouse


def drop_catalog_entry(warehouse):
    warehouse.spark.sql(f"DROP TABLE {warehouse.name_of(NOTES)}")


def test_discovers_tables_missing_from_catalog(filled):
    drop_catalog_entry(filled)
    assert filled.tables() == [NOTES]
    statement = f"SELECT * FROM {filled.namespace}_silver.notes"
    assert filled.sql(statement) is None
    assert_rows(filled.sql(statement, returns=True), INITIAL_ROWS)


def test_replace_drops_all_existing_partitions(spark, filled):
    drop_catalog_entry(filled)
    filled.replace(NOTES, notes(spark))
    drop_catalog_entry(filled)
    assert filled.read(NOTES).columns == ["key", "value", "bucket"]
    assert_rows(filled.read(NOTES), [])


def test_failed_or_interrupted_replace_preserves_previous_table(spark, filled):
    failing_df = filled.read(NOTES).withColumn(
        "value", F.raise_error("made to fail").cast("int")
    )
    with pytest.raises(Exception, match="made to fail"):
        filled.replace(NOTES, failing_df, arranged=True)
    assert_rows(filled.read(NOTES), INITIAL_ROWS)

    active_dir = Path(filled.path_of(NOTES).removeprefix("file:"))
    (staging_dir,) = set(active_dir.parent.iterdir()) - {active_dir}
    (staging_dir / "_table.json").write_text('{"number": 1, "sta')
    drop_catalog_entry(filled)
    assert_rows(filled.read(NOTES), INITIAL_ROWS)


def test_replace_can_read_from_target_table(filled):
    for _ in range(3):
        filled.replace(
            NOTES, filled.read(NOTES).withColumn("value", F.col("value") * 2)
        )
    assert_rows(
        filled.read(NOTES),
        [(key, 8 * value, bucket) for key, value, bucket in INITIAL_ROWS],
    )


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO {0} SELECT * FROM {0}",
        "WITH again AS (SELECT * FROM {0}) INSERT INTO {0} SELECT * FROM again",
        "FROM {0} INSERT INTO {0} SELECT *",
    ],
)
def test_sql_is_read_only_unless_writes_are_enabled(filled, statement):
    table_name = filled.name_of(NOTES)
    with pytest.raises(ValueError, match="writes are off"):
        filled.sql(statement.format(table_name))
    assert not filled.sql(f"DESCRIBE {table_name}", returns=True).isEmpty()
    assert_rows(filled.read(NOTES), INITIAL_ROWS)
    filled.sql(statement.format(table_name), writes=True)
    assert_rows(filled.read(NOTES), INITIAL_ROWS * 2)


def test_cluster_requires_warehouse_root_on_shared_storage(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        Warehouse(spark, "rail")


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="notes"):
        warehouse.read(NOTES)


def test_namespace_must_be_plain_sql_identifier(spark):
    with pytest.raises(ValueError, match="plain SQL name"):
        Warehouse(spark, "../elsewhere")


def test_replace_groups_updates_deletes_and_inserts_groups(spark, filled):
    untouched_files = list_partition_files(filled.folder, "2")
    scope = groups(spark, (None, 1), ("c", None), ("d", 0))
    filled.replace_groups(NOTES, scope, notes(spark, (None, 5, 1), ("d", 6, 0)))
    expected = [("a", 1, 1), (None, 5, 1), ("b", 3, 2), ("d", 6, 0)]
    assert_rows(filled.read(NOTES), expected)
    assert list_partition_files(filled.folder, "2") == untouched_files
    drop_catalog_entry(filled)
    assert_rows(filled.read(NOTES), expected)


def test_interrupted_partition_overwrite_recovers_without_data_loss(spark, filled):
    class InterruptedWarehouse(Warehouse):
        def _publish(self, table, rows, partitions):
            super()._publish(table, rows.limit(0), partitions)
            raise InterruptedError

    with pytest.raises(InterruptedError):
        interrupted_warehouse = InterruptedWarehouse(
            spark, filled.namespace, filled.root
        )
        interrupted_warehouse.replace_groups(
            NOTES, groups(spark, ("a", 1)), notes(spark, ("a", 9, 1))
        )
    assert filled.read(NOTES).filter("bucket = 1").isEmpty()
    assert_rows(filled.read_for_update(NOTES), [("a", 9, 1), *INITIAL_ROWS[1:]])


def test_append_missing_skips_existing_keys_and_uncommitted_files(spark, filled):
    (data_file,) = list_partition_files(filled.folder, "2")
    uncommitted_dir = (
        data_file.parent.parent
        / "_temporary/0/task_202301010000_0001_m_000000/bucket=2"
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-left-over.parquet").write_bytes(data_file.read_bytes())

    for _ in range(2):
        filled.append_missing(
            NOTES, notes(spark, (None, 9, 1), ("e", 7, 3), ("e", 7, 3)), ["key"]
        )
        assert_rows(filled.read(NOTES), [*INITIAL_ROWS, ("e", 7, 3)])


def test_outranking_returns_only_new_or_higher_ranked_rows(spark, filled):
    incoming_df = notes(spark, ("a", 1, 1), ("b", 4, 2), ("c", 3, None), ("z", 0, 1))
    assert_rows(
        filled.outranking(NOTES, incoming_df, ["key"], F.col("value")),
        [("b", 4, 2), ("z", 0, 1)],
    )


def mock_session_without_shared_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs


def test_shared_checkpoint_dir_is_optional_only_in_local_mode():
    local_session, checkpoint_dirs = mock_session_without_shared_dir("local[2]")
    assert [get_shared_folder(local_session)] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_shared_dir("yarn")[0])


def test_preview_returns_source_run_and_leaves_no_catalog_entry(spark, unruly_data):
    (preview_row,) = preview_unsaved_runs(spark, unruly_data).collect()
    assert (
        preview_row
        in with_json_string(
            TRAIN_RUNS.read(spark, unruly_data), "timeTableRows"
        ).collect()
    )
    assert not spark.catalog.tableExists("parsed_runs")
