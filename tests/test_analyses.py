"""Tests for train, operations, route and network analyses against hand-computed results."""

from datetime import date, timedelta

from tests.builders import DAY, changed, run
from tests.compare import assert_rows

MONDAY = date.fromisoformat(DAY)


def day(day_offset):
    return MONDAY + timedelta(days=day_offset)


def arriving(train, delay, day_offset=0, **fields):
    return run(train, f"A D 06:00 0; B A 07:00 {delay}", str(day(day_offset)), **fields)


def make_run_via(train, stations, day_offset=0, **fields):
    legs = (
        f"{src} D 06:00 0; {dst} A 06:00 0" for src, dst in zip(stations, stations[1:])
    )
    return run(train, ";".join(legs), str(day(day_offset)), **fields)


def make_stations(codes):
    return [{"stationShortCode": code} for code in codes]


def corridor(corridor_id, origin, destination="Z", category="Long-distance"):
    return dict(
        corridor_id=corridor_id,
        origin=origin,
        destination=destination,
        category=category,
    )


def test_weekly_top_ten_ends_on_sunday_and_breaks_ties_by_lowest_train_number(ask):
    runs = [arriving(train, 3) for train in range(1, 12)]
    runs += [
        arriving(20, 2),
        arriving(20, -9, 1),
        arriving(20, 2, 6),
        arriving(20, 1, 7),
    ]
    runs += [arriving(21, 0, 7), arriving(22, "-", 7), arriving(1, 99, version=0)]
    assert_rows(
        ask("worst_trains_per_week", runs).drop("trainCategory"),
        [(MONDAY, 1, 20, 3, 4, 2), (day(7), 1, 20, 1, 1, 1)]
        + [(MONDAY, train + 1, train, 1, 3, 3) for train in range(1, 10)],
    )


def test_rolling_windows_look_back_exactly_6_and_27_days(ask):
    delays = {-1: "-", 0: 5, 6: 7, 7: -3, 27: "-", 28: 8}
    assert_rows(
        ask(
            "rolling_train_punctuality",
            [arriving(1, delay, offset) for offset, delay in delays.items()],
        ),
        [
            (1, day(-1), 0, None, 0, None, None),
            (1, day(0), 1, 5.0, 1, 5.0, 1.0),
            (1, day(6), 2, 6.0, 2, 6.0, 1 / 2),
            (1, day(7), 2, 2.0, 3, 3.0, 2 / 3),
            (1, day(27), 0, None, 3, 3.0, 2 / 3),
            (1, day(28), 1, 8.0, 3, 4.0, 1 / 3),
        ],
    )


def test_local_hour_skips_from_two_to_four_at_dst_start(ask):
    sunday = "2023-03-26"
    times_with_offset = {0: f"{sunday}T04:00:00+03:00"}
    runs = [
        run(
            1, "A D 00:59 5; B A 01:00 9; B D 01:00 6; C A 02:00 0; C D 02:00 -", sunday
        ),
        changed(
            run(2, "A D 00:00 -2", sunday, commuterLineID=""),
            scheduledTime=times_with_offset,
        ),
        run(3, "A D 21:00 1", sunday, commuterLineID="Z"),
    ]
    assert_rows(
        ask("local_hour_delay_profile", runs),
        [(None, 7, 2, 1, 0, 5.0), (None, 7, 4, 2, 1, 2.0), ("Z", 1, 0, 1, 0, 1.0)],
    )


def test_leg_exactly_one_minute_over_schedule_is_not_slow(ask):
    runs = [arriving(train, delay) for train, delay in enumerate([1, 2, -6, "-"])]
    runs.append(run(9, "B D 06:00 -; A A 07:00 0; A D 07:00 0; ? A 08:00 0"))
    assert_rows(
        ask("segment_running_times", runs),
        [
            ("A", "B", 4, 3, 3600.0, -60.0, 120, 1),
            ("B", "A", 1, 0, None, None, None, 0),
        ],
    )


def test_dwell_overrun_counts_in_full_above_one_minute_threshold(ask):
    repeat_visit_run = run(1, "B A 07:00 0; B D 07:02 1; B A 08:00 0; B D 08:04 2")
    non_stopping_run = changed(
        run(2, "B A 07:00 0; B D 07:00 9"), trainStopping={0: False}
    )
    runs = [
        repeat_visit_run,
        non_stopping_run,
        run(3, "B A 07:00 0; B D 07:02 -; B A 08:00 0; C D 08:01 9"),
    ]
    assert_rows(
        ask("station_dwell_overruns", runs),
        [("B", "Long-distance", 2, 180.0, 270.0, 1, 120)],
    )


def test_trains_exactly_two_minutes_apart_are_not_bunched(ask):
    delays_by_line = {"Z": [0, 0, 2, 10], "K": [3, 3], "P": [0], "": [0, 1]}
    departures = [
        (line, delay) for line, delays in delays_by_line.items() for delay in delays
    ]
    runs = [
        run(train, f"A D 06:55 {delay}; B A 08:00 0", commuterLineID=line)
        for train, (line, delay) in enumerate(departures)
    ]
    assert_rows(
        ask("line_headway_regularity", runs),
        [
            ("Z", "A", "B", DAY, 4, 200.0, 480, 1, 204.0),
            ("K", "A", "B", DAY, 2, 0.0, 0, 1, None),
        ],
    )


def test_ready_notice_in_same_second_as_scheduled_departure_is_on_time(ask):
    notices = [("06:00:00.9", True, 6), ("06:00:01", True, 6), ("05:59:29", True, 5)]
    runs = [
        changed(
            run(train, f"A D 06:00 {delay}"),
            trainReady={0: {"accepted": accepted, "timestamp": f"{DAY}T{ready_time}Z"}},
        )
        for train, (ready_time, accepted, delay) in enumerate(
            [*notices, ("05:00:00", False, 9)]
        )
    ]
    assert_rows(ask("train_ready_lead_times", runs), [(10, None, 3, 10.0, 1, 2, 1)])


def test_only_delay_increases_are_attributed_to_causes(ask):
    track = {"categoryCode": "T"}
    weather = {"categoryCode": "W", "detailedCategoryCode": "W1"}
    row = run(1, "A D 06:00 2; B A 07:00 -; B D 07:00 8; C A 08:00 3; C D 08:00 5")
    causes = {1: [weather], 2: [track, track, weather], 3: [track], 4: None}
    assert_rows(
        ask("delay_cause_attribution", [changed(row, causes=causes)]),
        [
            (True, "T", None, 2, 4.0, 0.4),
            (True, "W", "W1", 1, 2.0, 0.2),
            (False, None, None, 2, 4.0, 0.4),
        ],
    )


def test_imputes_missing_delays_within_run_and_skips_cancelled_events(ask):
    delays = ["-", 1, "-", "-", "-", 3, "-"]
    run_with_gaps = changed(
        run(1, ";".join(f"A D 06:00 {delay}" for delay in delays)), cancelled={3: True}
    )
    filled_df = ask("fill_missing_delays", [run_with_gaps, run(2, "A D 06:00 -")])
    assert_rows(
        filled_df.select("trainNumber", "event_pos", "filled_delay", "basis"),
        [
            (1, 0, 1.0, "later"),
            (1, 2, 1.5, "between"),
            (1, 4, 2.5, "between"),
            (1, 6, 3.0, "earlier"),
            (2, 0, None, "none"),
        ],
    )


def test_reverting_to_previous_route_starts_new_period_but_date_gap_does_not(ask):
    routes = {0: "AB", 5: "AB", 6: "A?B", 7: "", 8: "AB"}
    history_df = ask(
        "train_route_history",
        [make_run_via(1, route, offset) for offset, route in routes.items()],
    )
    assert_rows(
        history_df.select("period_no", "route", "valid_from", "valid_to", "runs"),
        [
            (1, "A-B", "2023-05-01", "2023-05-07", 2),
            (2, "A-?-B", "2023-05-07", "2023-05-09", 1),
            (3, "A-B", "2023-05-09", None, 1),
        ],
    )


def test_route_variants_with_equal_run_counts_share_rank(ask):
    runs = [
        make_run_via(1, "ABD"),
        make_run_via(1, "ABD", 1),
        make_run_via(2, "ACD"),
        make_run_via(3, "ACD"),
        make_run_via(4, "AD"),
    ]
    assert_rows(
        ask(
            "route_variants",
            [*runs, make_run_via(5, "A?D"), make_run_via(6, "DA", cancelled=True)],
        ),
        [
            (["A", "B", "D"], "A", "D", 2, 1, 0.4, 1),
            (["A", "C", "D"], "A", "D", 2, 2, 0.4, 1),
            (["A", "D"], "A", "D", 1, 1, 0.2, 3),
            (["D", "A"], "D", "A", 1, 1, 1.0, 1),
        ],
    )


def test_trip_ends_at_first_arrival_after_first_departure(ask):
    loop_timetable = (
        "PSL A 22:00 9; KAJ D 23:00 -2; PSL A 25:00 3; KAJ D 26:00 9; PSL A 27:00 9"
    )
    runs = [
        run(1, loop_timetable),
        changed(run(2, "KAJ D 06:00 1; PSL A 12:00 -"), cancelled={1: True}),
        run(3, "PSL A 06:00 0; KAJ D 12:00 0"),
        run(4, loop_timetable, trainCategory="Cargo"),
    ]
    assert_rows(
        ask("corridor_run_delays", runs),
        [(1, DAY, 10, -2, 3, 5, False), (2, DAY, 10, 1, None, None, True)],
    )


def test_corridor_codes_match_literally_and_duplicate_corridors_each_return_rows(ask):
    timetable = "KAJ D 06:00 4; PSL A 12:00 7; PSL D 12:01 9; HKI A 12:06 9"
    corridors = [
        corridor(1, "KAJ", "PSL"),
        corridor(2, "KAJ", "PSL"),
        corridor(3, "K.J", "PSL"),
    ]
    corridors.append(corridor(4, "KAJ", "PSL", None))
    assert_rows(
        ask("all_corridors_timeliness", [run(1, timetable)], corridors=corridors),
        [(1, 1, MONDAY, 4, 7), (2, 1, MONDAY, 4, 7)],
    )


def test_unknown_station_does_not_connect_network_components(ask):
    runs = [
        make_run_via(1, "CBA"),
        make_run_via(2, "AB"),
        make_run_via(3, "CXD"),
        make_run_via(4, "EED"),
    ]
    assert_rows(
        ask("network_components", runs, stations=make_stations("ABCDEF")),
        [("A", "A", 3, 1), ("B", "A", 3, 2), ("C", "A", 3, 1)]
        + [("D", "D", 2, 1), ("E", "D", 2, 1), ("F", "F", 1, 0)],
    )


def test_shortest_path_breaks_ties_by_fewest_hops(ask):
    runs = [
        run(
            1,
            "A D 06:00 0; B A 06:10 0; B D 07:00 0; C A 07:10 0; C D 07:10 0; D A 07:11 0",
        ),
        run(2, "A D 06:00 0; C A 06:20 0"),
        run(3, "A D 06:00 0; D A 06:22 0"),
        run(4, "A D 06:00 0; E A 06:00 0; E D 06:00 0; A A 06:05 0"),
    ]
    tables = {
        "stations": make_stations("ABCDE"),
        "corridors": [corridor(1, "A"), corridor(2, "X")],
    }
    assert_rows(
        ask("shortest_scheduled_times", runs, **tables),
        [
            ("A", "A", 0, 0),
            ("A", "B", 600, 1),
            ("A", "C", 1200, 1),
            ("A", "D", 1260, 2),
        ],
    )


def test_reachability_follows_passenger_trains_forward_between_commercial_stops(ask):
    express_run = changed(make_run_via(1, "ABC"), commercialStop={1: False, 2: False})
    runs = [
        express_run,
        make_run_via(2, "ECDB"),
        make_run_via(3, "AD", trainCategory="Cargo"),
        make_run_via(4, "BFA"),
    ]
    assert_rows(
        ask("fewest_trains_to_reach", runs, corridors=[corridor(1, "A")]),
        [("A", "C", 1), ("A", "D", 2), ("A", "B", 2), ("A", "F", 3)],
    )
