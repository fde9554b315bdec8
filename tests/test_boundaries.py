"""Tests for query boundary conditions on small datasets with hand-computed results."""

from datetime import date, datetime

import pytest

from tests.builders import DAY, changed, run
from tests.compare import assert_rows

MAY_DAY = date.fromisoformat(DAY)
CORRIDOR_TIMETABLE_TEMPLATE = "KAJ D 06:00 {}; KUO A 08:00 {}; KUO D 08:05 0; PSL A 12:00 {}; PSL D 12:01 0; HKI A 12:06 0"


@pytest.mark.parametrize(
    "name",
    [
        "lateness_report_series",
        "lateness_report_summary",
        "corridor_delay_split",
        "corridor_delay_causes",
        "incremental_corridor_timeliness",
    ],
)
def test_malformed_timestamp_outside_corridor_fails_job(ask, name):
    off_corridor_run = run(2, "A D 06:00 0; B A 07:00 0", trainCategory="Cargo")
    runs = [
        run(1, CORRIDOR_TIMETABLE_TEMPLATE.format(0, 0, 0)),
        changed(off_corridor_run, scheduledTime={1: "noon"}),
    ]
    with pytest.raises(Exception, match="Unreadable time"):
        ask(name, runs).collect()


def test_dimension_join_returns_row_per_category_and_keeps_unmatched_stops(ask):
    runs = [
        run(1, "A D 06:00 1; A A 07:00 2"),
        run(1, "B D 06:00 3; B A 07:00 -", "2023-05-02", trainCategory="Cargo"),
        run(None, "C D 06:00 4"),
    ]
    columns = [
        "station_name",
        "arrival_lateness",
        "matched",
        "train_category",
        "route_length",
    ]
    assert_rows(
        ask("stops_with_train_dimension", runs).select(columns),
        [
            ("A", 2, True, "Long-distance", 1),
            ("A", 2, True, "Cargo", 2),
            ("B", None, True, "Long-distance", 1),
            ("B", None, True, "Cargo", 2),
            ("C", None, False, None, None),
        ],
    )


def test_delays_are_split_by_sign_only_at_corridor_endpoints(ask):
    delays = [(1, 9, -1), (-2, -9, 3), (0, 9, "-")]
    split_df = ask(
        "corridor_delay_split",
        [run(n, CORRIDOR_TIMETABLE_TEMPLATE.format(*d)) for n, d in enumerate(delays)],
    )
    nonzero_delays = {
        (0, "KAJ"): (0, 0, 1, 0),
        (0, "PSL"): (0, -1, 0, 0),
        (1, "KAJ"): (0, 0, 0, -2),
        (1, "PSL"): (3, 0, 0, 0),
    }
    stops = [
        (train, station)
        for train in range(3)
        for station in ("KAJ", "KUO", "PSL", "HKI")
    ]
    expected = [
        (*stop, MAY_DAY, *nonzero_delays.get(stop, (0, 0, 0, 0))) for stop in stops
    ]
    assert_rows(split_df.drop("stop_sk"), expected)


def test_earliest_arrival_enforces_180_second_transfer_and_one_day_limit(ask):
    missed_transfer_times = {0: f"{DAY}T07:02:59.900Z"}
    runs = [
        run(1, "KAJ D 00:00 0; A A 07:00 0"),
        run(
            2,
            "A D 07:03 0; B A 09:00 0; B D 09:00 0; C A 24:00 0; C D 24:00 0; D A 24:01 0",
        ),
        changed(
            run(3, "A D 07:00 0; B A 08:00 0"), scheduledTime=missed_transfer_times
        ),
        run(4, "KAJ D 01:00 0; B A 02:00 0", trainCategory="Cargo"),
    ]
    arrivals = {
        "A": "2023-05-01 07:00",
        "B": "2023-05-01 09:00",
        "C": "2023-05-02 00:00",
    }
    assert_rows(
        ask("earliest_arrival", runs),
        [
            (MAY_DAY, station, datetime.fromisoformat(ts))
            for station, ts in arrivals.items()
        ],
    )


def test_delay_propagates_within_fifteen_minutes_inclusive(ask):
    runs = [
        run(1, "A D 06:00 0; B A 07:00 6; B D 07:01 6; C A 08:00 6"),
        run(2, "A D 06:10 0; B A 07:15 6"),
        run(3, "A D 06:20 0; B A 07:25 5"),
        run(4, "A D 06:30 0; B A 07:31 6"),
        run(5, "A D 06:31 0; B A 07:31 6"),
    ]
    chains_df = ask("knock_on_delay_chains", runs).select(
        "trainNumber", "legs", "runs", "depth"
    )
    assert_rows(chains_df, [(1, 3, 2, 1), (4, 1, 1, 0), (5, 1, 1, 0)])


def test_adjacent_occupancy_intervals_do_not_conflict(ask):
    def make_visit(train, arrival, departure, track="1"):
        return changed(
            run(train, f"A A {arrival} 0; A D {departure} 0"),
            commercialTrack={0: track},
        )

    intervals = [
        ("06:00", "06:10"),
        ("06:10", "06:20"),
        ("06:10", "06:11"),
        ("06:15", "06:15"),
    ]
    overnight_runs = [make_visit(8, "23:50", "24:10"), make_visit(9, "24:09", "24:30")]
    runs = [
        *(make_visit(n, *interval) for n, interval in enumerate(intervals)),
        *overnight_runs,
    ]
    assert_rows(
        ask(
            "track_occupancy_conflicts",
            [*runs, make_visit(10, "06:00", "07:00", track="")],
        ),
        [("A", "1", MAY_DAY, 4, 3, 1), ("A", "1", date(2023, 5, 2), 1, 1, 1)],
    )


def test_timetable_audit_reports_count_and_first_position_per_defect(ask):
    malformed_run = run(3, "A D 06:00 0; B D 05:59 0; C A 07:00 0")
    runs = [
        run(1, "A D 06:00 0; B A 06:00 0"),
        run(2),
        changed(malformed_run, scheduledTime={2: None}),
    ]
    assert_rows(
        ask("timetable_shape_audit", runs).drop("departureDate", "operatorUICCode"),
        [
            (2, "no_events", 1, None),
            (3, "odd_count", 1, None),
            (3, "wrong_type", 2, 1),
            (3, "station_mismatch", 1, 2),
            (3, "time_missing", 1, 2),
            (3, "time_backwards", 1, 1),
        ],
    )


def test_delay_audit_tolerates_exactly_one_minute_difference(ask):
    row = changed(
        run(1, "A D 06:00 2; B A 07:00 2; B D 08:00 2; C A 09:00 -"),
        actualTime={0: f"{DAY}T09:03:00+03:00", 1: f"{DAY}T07:03:01Z"},
        differenceInMinutes={2: None},
    )
    assert_rows(
        ask("delay_consistency_audit", [row]).select(
            "event_pos", "computed_seconds", "problem"
        ),
        [(1, 181, "mismatch"), (2, 120, "missing")],
    )


def test_suggests_match_for_unknown_station_by_uic_code(ask):
    row = run(1, "KAJ D 06:00 0; kaj A 07:00 0; KAJ D 08:00 0; ? A 09:00 0")
    runs = [changed(row, stationUICCode={1: 1, 2: None})] * 2
    stations = [
        {"stationShortCode": code, "stationUICCode": 1} for code in ("KAJX", "KAJ")
    ]
    assert_rows(
        ask("station_reference_check", runs, stations=stations),
        [
            ("kaj", 1, "unknown_code", 2, 1, "KAJ"),
            ("KAJ", None, "id_mismatch", 2, 1, None),
            (None, 99, "missing_code", 2, 1, None),
        ],
    )


def test_cause_code_validity_bounds_are_inclusive(ask):
    causes = {0: [{"thirdCategoryCode": code} for code in ("T", "U", None)]}
    days = ["2023-05-01", "2023-05-02", "2023-05-03"]
    runs = [changed(run(1, "A D 06:00 0", day), causes=causes) for day in days]
    cause_codes = [
        {"cause_id": 7, "thirdCategoryCode": "T", "validFrom": DAY, "validTo": days[1]}
    ]
    assert_rows(
        ask("cause_validity_check", runs, cause_codes=cause_codes),
        [
            ("T", "valid", 7, 2, days[0], days[1]),
            ("T", "out_of_period", None, 1, days[2], days[2]),
            ("U", "unlisted", None, 3, days[0], days[2]),
        ],
    )


def test_exactly_half_or_twice_baseline_volume_is_normal(ask):
    volumes = {1: 2, 2: 2, 3: 2, 4: 2, 8: 1, 9: 4, 11: 5}
    runs = [
        run(n, day=f"2023-05-{day:02}")
        for day, count in volumes.items()
        for n in range(count)
    ]
    second_week_df = ask("daily_volume_anomalies", runs).filter("flag != 'unknown'")
    assert_rows(
        second_week_df.select("runs", "baseline", "flag"),
        [(1, 2.0, "normal"), (4, 2.0, "normal"), (0, 2.0, "low"), (5, 2.0, "high")],
    )


def test_five_minute_delay_is_punctual_for_station_pair(ask):
    runs = [
        run(1, "A D 06:00 0; B A 07:00 5; B D 07:00 5; C A 07:00 -"),
        run(2, "A D 06:00 0; B A 06:30 6"),
    ]
    assert_rows(
        ask("station_pair_punctuality", runs),
        [
            ("A", "B", 2, 2, 1, 5.5, 1800),
            ("A", "C", 1, 0, 0, None, 3600),
            ("B", "C", 1, 0, 0, None, None),
        ],
    )


def test_station_daily_averages_exclude_cancelled_arrivals_and_null_delays(ask):
    runs = [run(n, f"A A 23:59 {delay}") for n, delay in enumerate([5, 6, -2, "-", 60])]
    changed(runs[-1], cancelled={0: True})
    assert_rows(
        ask("station_daily_punctuality", runs),
        [("A", MAY_DAY, None, 5, 1, 3, 2, 3.0, 6)],
    )


def test_late_streak_ignores_null_delay_and_ends_at_five_minute_delay(ask):
    delays = [6, "-", 8, 5, 9, 0, 7, 7]
    runs = [
        run(1, f"A A 06:00 {delay}", f"2023-05-1{day}")
        for day, delay in enumerate(delays)
    ]
    assert_rows(
        ask("late_streaks", runs).drop("trainNumber"),
        [
            (1, "2023-05-10", "2023-05-12", 2, 14, 8),
            (2, "2023-05-16", "2023-05-17", 2, 14, 7),
        ],
    )


def test_run_is_fully_cancelled_when_flagged_or_all_events_are_cancelled(ask):
    timetable = "A D 06:00 0; B A 07:00 0"
    runs = [
        run(1, timetable, cancelled=True),
        changed(run(2, timetable), cancelled={0: True, 1: True}),
        changed(run(3, timetable), cancelled={1: True}),
        run(4),
    ]
    assert_rows(
        ask("cancellation_rates", runs), [(DAY, "Long-distance", 4, 2, 1, 0.75, 2)]
    )


def test_delay_buildup_is_relative_to_origin(ask):
    runs = [
        run(1, CORRIDOR_TIMETABLE_TEMPLATE.format(1, 5, 9)),
        run(2, CORRIDOR_TIMETABLE_TEMPLATE.format(3, 6, "-")),
    ]
    assert_rows(
        ask("corridor_delay_buildup", runs),
        [("KUO", 7200.0, 2, 2, 1, 5.5, 3.5), ("PSL", 21600.0, 2, 1, 1, 9.0, 8.0)],
    )


def test_stop_is_counted_once_per_cause_category(ask):
    causes = {
        1: [{"categoryCode": "A"}],
        2: [{"categoryCode": "A"}, {"categoryCode": "B"}],
    }
    runs = [
        changed(run(1, CORRIDOR_TIMETABLE_TEMPLATE.format(0, 7, 0)), causes=causes),
        changed(
            run(2, CORRIDOR_TIMETABLE_TEMPLATE.format(0, -3, 0)), causes={1: causes[1]}
        ),
        changed(
            run(3, CORRIDOR_TIMETABLE_TEMPLATE.format(0, 99, 0), trainCategory="Cargo"),
            causes=causes,
        ),
    ]
    expected = [("KUO", "A", 2, 2, 3.5, 7), ("KUO", "B", 1, 1, 7.0, 7)]
    assert_rows(ask("corridor_delay_causes", runs), expected)


def test_recommended_margin_is_90th_percentile_of_leg_overruns(ask):
    runs = [run(delay, f"A D 06:00 0; B A 07:00 {delay}") for delay in range(1, 11)]
    assert_rows(
        ask("timetable_margin_advice", runs),
        [("A", "B", "Long-distance", 10, 300, 540)],
    )


def test_regular_weekday_requires_runs_in_more_than_half_of_weeks(ask):
    mondays = ["01", "08", "22"]
    tuesdays = ["02", "23"]
    runs = [run(1, day=f"2023-05-{day}") for day in mondays + tuesdays]
    runs += [
        run(1, day="2023-05-09", timetableType="ADHOC"),
        run(1, departureDate="soon"),
        run(2),
    ]
    extra_dates = ["2023-05-02", "2023-05-09", "2023-05-23"]
    assert_rows(
        ask("train_running_calendar", runs),
        [
            (1, MAY_DAY, date(2023, 5, 23), 6, [1], ["2023-05-15"], extra_dates),
            (2, MAY_DAY, MAY_DAY, 1, [], [], [DAY]),
        ],
    )


def test_latest_report_per_event_is_reconciled_with_final_run(ask):
    def make_report(report_id, train, event_pos, station, event_type, time, delay):
        fields = {
            "event_pos": event_pos,
            "stationShortCode": station,
            "type": event_type,
        }
        actual_time = datetime.fromisoformat(f"{DAY} {time}")
        row = run(train, actualTime=actual_time, differenceInMinutes=delay, **fields)
        return row | {"report_id": report_id, "received_at": datetime(2023, 5, 2)}

    reports = [
        make_report(1, 1, 0, "A", "DEPARTURE", "06:30", 30),
        make_report(2, 1, 0, "A", "DEPARTURE", "06:01:00.999", 1),
        make_report(3, 1, 1, "B", "ARRIVAL", "06:59:30.5", None),
        make_report(4, 1, 2, "b", "DEPARTURE", "07:01", 0),
        make_report(5, 1, 3, "C", "ARRIVAL", "08:00", 0),
        make_report(6, 3, 0, "A", "DEPARTURE", "06:00", 0),
    ]
    final_runs = [run(1, "A D 06:00 1; B A 07:00 0; B D 07:01 0; C A 08:00 -"), run(2)]
    result_df = ask(
        "live_report_agreement", [], stop_reports=reports * 2, final_runs=final_runs
    )
    assert_rows(
        result_df.drop("departureDate", "operatorUICCode"),
        [
            (1, True, 3, 2, 2, 1, 1, 15.0, 2 / 3),
            (2, True, 0, 0, 0, 0, 0, None, None),
            (3, False, 0, 0, 1, 0, 0, None, None),
        ],
    )
