"""Tests for staging responses in the data lake and loading the staged daily partitions."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from railtally.models.tables import BRONZE_RUNS
from railtally.plans.build import write_bronze
from railtally.plans.ingest import (
    count_runs_jsonl,
    ingest,
    load_staged_days,
    write_runs_jsonl,
)
from railtally.sources import lake as lake_module
from railtally.sources.days import DayRange
from railtally.sources.lake import read_day_files
from railtally.sources.scratch import generate_unique_name
from tests.builders import make_df, make_response, responses, run
from tests.compare import assert_rows, list_partition_files

NEXT_DAY = "2023-05-02"


def get_staged_train_numbers(lake):
    return sorted(row.trainNumber for row in lake.runs().collect())


def test_body_is_staged_as_single_line_partitioned_by_year_and_month(spark, lake):
    body = [run(1, "ÄÖ D 06:00 1", seatCount=300)]
    pretty_json = json.dumps(body, indent=2, ensure_ascii=False)
    lake.stage(
        responses(
            spark,
            make_response(1, pretty_json, "2023-12-31"),
            make_response(2, [], "2024-01-01"),
        )
    )

    bodies_dir = Path(lake.folder, "bodies")
    (file_2023,) = bodies_dir.glob(
        "year=2023/month=12/departure_date=2023-12-31/part-*"
    )
    (file_2024,) = bodies_dir.glob(
        "year=2024/month=01/departure_date=2024-01-01/part-*"
    )
    assert [json.loads(line) for line in file_2023.read_text("utf-8").splitlines()] == [
        body
    ]
    assert file_2024.read_text() == "[]\n"


def test_refetch_overwrites_only_matching_feed_and_day(spark, lake):
    first_batch = [
        make_response(1, [run(1)]),
        make_response(2, [run(2)], feed=2),
        make_response(3, [run(3)], NEXT_DAY),
    ]
    lake.stage(responses(spark, *first_batch))
    files_before = list_partition_files(lake.folder, NEXT_DAY)

    lake.stage(responses(spark, make_response(4, [])))
    assert get_staged_train_numbers(lake) == [2, 3]
    assert list_partition_files(lake.folder, NEXT_DAY) == files_before
    assert_rows(
        lake.contents().select("fetch_id", "run_count"), [(2, 1), (3, 1), (4, 0)]
    )


def test_failed_and_stale_responses_do_not_overwrite_staged_body(spark, lake, caplog):
    lake.stage(
        responses(spark, make_response(5, [run(1)]), make_response(6, [run(1)], feed=2))
    )
    lake.stage(
        responses(
            spark,
            make_response(4, [run(2)]),
            make_response(7, [], http_status=500),
            make_response(8, "[{"),
        )
    )
    assert get_staged_train_numbers(lake) == [1, 1]
    assert_rows(
        lake.failed_requests().select("fetch_id", "http_status"), [(7, 500), (8, 200)]
    )
    assert "2 requests" in caplog.text


def test_interrupted_staging_is_recovered_on_next_call(spark, lake, monkeypatch):
    lake.stage(
        responses(spark, make_response(1, [run(1)]), make_response(2, [run(2)], feed=2))
    )
    original_overwriting = lake_module.overwriting

    def fail_on_manifest_write(df, *columns):
        if "digest" in df.columns:
            raise InterruptedError
        return original_overwriting(df, *columns)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake_module, "overwriting", fail_on_manifest_write)
        lake.stage(responses(spark, make_response(3, [run(3)])))

    lake.stage(responses(spark, make_response(4, [run(4)], feed=4)))
    assert get_staged_train_numbers(lake) == [2, 3, 4]
    assert_rows(lake.contents().select("fetch_id"), [(2,), (3,), (4,)])


def test_ingest_stages_date_range_but_loads_entire_lake(spark, tmp_path):
    responses_df = responses(
        spark, *(make_response(n, [run(n)], f"2023-05-0{n}") for n in (1, 2, 3))
    )
    namespace = generate_unique_name()

    def ingest_range(start, end):
        bronze_df = ingest(
            responses_df, str(tmp_path), namespace, DayRange.parse(start, end)
        )
        return bronze_df.select("trainNumber")

    assert_rows(ingest_range(None, "2023-05-01"), [(1,)])
    assert_rows(ingest_range("2023-05-03", "2023-05-03"), [(1,), (3,)])


def test_staging_raises_when_start_is_after_last_day(spark, lake):
    with pytest.raises(ValueError, match="reversed"):
        lake.stage(responses(spark, make_response(1, [])), DayRange.parse(NEXT_DAY))


def test_lake_does_not_retain_duplicate_body_in_journal(spark, lake):
    lake.stage(responses(spark, make_response(1, [run(1)])))
    assert not Path(lake.folder, "_journal").exists()
    lake.stage(responses(spark, make_response(2, [run(2)])))
    assert (
        sum(
            pq.read_metadata(f).num_rows for f in Path(lake.folder).glob("_j*/*/part-*")
        )
        == 0
    )


def test_type_mismatch_fails_read_only_if_field_is_in_schema(spark, lake):
    lake.stage(
        responses(spark, make_response(1, [run(1, version="new", seatCount=300)]))
    )
    assert_rows(
        lake.runs(StructType.fromDDL("seatCount int, absent string")), [(300, None)]
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        lake.runs().count()


def test_read_day_files_reads_entire_archive(spark, tmp_path):
    json_by_day = {
        "2023-04-30": json.dumps([run(1), run(1)], indent=1),
        "2023-05-01": "[]",
    }
    for day, text in json_by_day.items():
        month_dir = tmp_path / day[:4] / day[5:7]
        month_dir.mkdir(parents=True)
        (month_dir / f"{day}.json").write_text(text)
    assert_rows(
        read_day_files(spark, str(tmp_path)).select("trainNumber"), [(1,), (1,)]
    )


def test_load_staged_days_overwrites_only_staged_partitions(spark, lake, warehouse):
    untouched_day = "2023-04-30"
    existing_runs = [
        run(1),
        run(2, day=NEXT_DAY),
        run(3, day=untouched_day),
        run(4, departureDate=None),
    ]
    write_bronze(warehouse, make_df(spark, existing_runs))
    files_before = list_partition_files(warehouse.folder, untouched_day)
    misdated_run = run(7, day=untouched_day)
    lake.stage(
        responses(
            spark,
            make_response(1, []),
            make_response(2, [run(5, day=NEXT_DAY), misdated_run], NEXT_DAY),
        )
    )
    for _ in range(2):
        load_staged_days(warehouse, lake)
        assert_rows(
            warehouse.read(BRONZE_RUNS).select("trainNumber"), [(3,), (4,), (5,), (7,)]
        )
    assert list_partition_files(warehouse.folder, untouched_day) == files_before


def test_runs_jsonl_preserves_all_elements_and_groups_by_train(spark, lake):
    elements = [
        run(1, seatCount=1),
        run(2, "A D 06:00 0"),
        run(1, seatCount=2),
        run("x"),
        [3],
    ]
    lake.stage(responses(spark, make_response(1, elements)))
    for _ in range(2):
        write_runs_jsonl(lake.bodies(), lake)

    files = sorted(Path(lake.folder).glob("run_lines/year=2023/month=05/part-*"))
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(records) == len(elements)
    assert all(element in records for element in elements)
    assert abs(records.index(elements[0]) - records.index(elements[2])) == 1
    counts_df = count_runs_jsonl(lake).select("trainNumber", "runs", "events")
    assert_rows(counts_df, [(1, 2, 0), (2, 1, 1), (None, 2, 0)])
