"""Test that streaming results are correct regardless of input order, batching or interruptions."""

import os
from datetime import datetime, timedelta

import pytest
from railtally.portable_sql import statement
from railtally.streaming.queries import JOBS
from tests.builders import add_file, make_response, run
from tests.compare import assert_rows, off_limits

WRITES_PER_BATCH = {
    "live_runs": 3,
    "silences": 3,
    "disruption_episodes": 3,
    "run_board": 1,
    "stop_reports": 1,
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that adds one input file, runs the named job and returns its result."""

    def ingest_file(job_name, *rows):
        job = JOBS[job_name]
        add_file(tmp_path, job.source, rows)
        return job.catch_up(warehouse, job.source.stream(spark, str(tmp_path)))

    return ingest_file


def at(minutes):
    return datetime(2023, 5, 1, 23) + timedelta(minutes=minutes)


def test_reporting_gap_is_triggered_by_other_runs_and_retracted_by_late_version(
    deliver,
):
    def ingest_version(train, minutes, **fields):
        version = run(
            train,
            version=minutes,
            runningCurrently=True,
            published_at=at(minutes),
            **fields,
        )
        return deliver("silences", version).select(
            "trainNumber", "silent_from", "heard_again_at"
        )

    assert_rows(ingest_version(1, 0), [])
    assert_rows(ingest_version(None, 61), [(1, at(0), None)])
    assert_rows(ingest_version(1, 60), [])


def test_late_report_merges_episodes_across_midnight(deliver):
    def ingest_reports(*minute_offsets):
        reports = [
            {
                "report_id": minutes,
                "stationShortCode": "PSL",
                "actualTime": at(minutes),
                "differenceInMinutes": 6,
            }
            for minutes in minute_offsets
        ]
        return deliver("disruption_episodes", *reports).select("started_at", "ended_at")

    isolated_episodes = [(at(-100), at(-100)), (at(200), at(200))]
    assert_rows(
        ingest_reports(-100, 0, 20, 80, 110, 200),
        [*isolated_episodes, (at(0), at(20)), (at(80), at(110))],
    )
    assert_rows(ingest_reports(50), [*isolated_episodes, (at(0), at(110))])


def test_trip_is_emitted_once_both_endpoints_are_reported_even_with_invalid_date(
    deliver,
):
    def ingest_report(report_id, station, event_type):
        report = run(
            1, departureDate="someday", stationShortCode=station, type=event_type
        )
        report |= {"report_id": report_id, "actualTime": at(report_id)}
        return deliver("live_corridor_trips", report).select(
            "departed_at", "arrived_at"
        )

    assert_rows(ingest_report(1440, "PSL", "ARRIVAL"), [])
    assert_rows(ingest_report(0, "KAJ", "DEPARTURE"), [(at(0), at(1440))])


def test_stale_response_does_not_overwrite_newer_empty_response(deliver):
    assert deliver("live_runs", make_response(1, [run(1)])).count() == 1
    assert deliver("live_runs", make_response(3, [])).count() == 0
    assert deliver("live_runs", make_response(2, [run(2)])).count() == 0


def test_late_files_with_old_modification_times_are_not_skipped(spark, tmp_path):
    """Every job reads its source's stream, so testing each source covers all jobs."""
    month_ago = (datetime.now() - timedelta(days=30)).timestamp()
    for source in {job.source.name: job.source for job in JOBS.values()}.values():
        sink_path = tmp_path / f"copy-of-{source.name}"
        for file_count in (1, 2):
            add_file(tmp_path, source, [{}])
            for late_file in tmp_path.glob("*/part-001.parquet"):
                os.utime(late_file, (month_ago, month_ago))
            writer = source.stream(spark, str(tmp_path)).writeStream.trigger(
                availableNow=True
            )
            writer.start(
                str(sink_path), checkpointLocation=f"{sink_path}-progress"
            ).awaitTermination()
            assert spark.read.parquet(str(sink_path)).count() == file_count


def make_delayed_train_report(minutes, delay=6):
    report = run(
        1, stationShortCode="PSL", actualTime=at(minutes), differenceInMinutes=delay
    )
    return report | {"report_id": minutes, "received_at": at(minutes)}


def moving(train, minutes):
    day = at(minutes).date().isoformat()
    return run(train, day=day, runningCurrently=True, published_at=at(minutes))


@pytest.mark.parametrize(
    ("name", "history", "news", "rows"),
    [
        (
            "disruption_episodes",
            [make_delayed_train_report(-600)],
            make_delayed_train_report(9000),
            2,
        ),
        (
            "station_delay_windows",
            [make_delayed_train_report(-600)],
            make_delayed_train_report(9000),
            8,
        ),
        ("silences", [moving(1, -600), moving(2, 8000)], moving(3, 9000), 2),
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_date_partitions(
    deliver, warehouse, name, history, news, rows
):
    deliver(name, *history)
    with off_limits(warehouse.folder, "2023-05-01"):
        deliver(name, news)
    assert JOBS[name].result(warehouse).count() == rows


def test_delay_alert_opens_at_ten_minutes_closes_at_five_and_splits_on_late_report(
    deliver,
):
    def ingest_delays(delays):
        alerts_df = deliver(
            "delay_alerts",
            *(make_delayed_train_report(*pair) for pair in delays.items()),
        )
        return alerts_df.select("opened_at", "closed_at", "peak_delay")

    assert_rows(
        ingest_delays({0: 9, 1: 10, 2: 6, 4: 30, 5: 5, 6: 9}), [(at(1), at(5), 30)]
    )
    assert_rows(
        ingest_delays({3: 5, 7: 10}),
        [(at(1), at(3), 10), (at(4), at(5), 30), (at(7), None, 10)],
    )


def test_job_without_input_files_returns_empty_result(spark, warehouse, tmp_path):
    job = JOBS["live_stops"]
    (tmp_path / "stop_reports.parquet").mkdir()
    assert_rows(job.catch_up(warehouse, job.source.stream(spark, str(tmp_path))), [])
