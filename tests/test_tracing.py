"""Test row-level tracing of data quality violations and changes against hand-computed results."""

from datetime import datetime, timedelta
from hashlib import md5

from tests.builders import DAY, changed, run
from tests.compare import assert_rows

NOON = datetime.fromisoformat(f"{DAY}T12:00")
CORRIDOR_TRIP = "KAJ D 06:00 1; PSL A 12:00 2; PSL D 12:01 2; HKI A 12:06 3"


def report(report_id, seconds_from_noon, event_pos=0, **fields):
    return {
        "report_id": report_id,
        "received_at": NOON + timedelta(seconds=seconds_from_noon),
        "trainNumber": 1,
        "departureDate": DAY,
        "operatorUICCode": 10,
        "event_pos": event_pos,
        **fields,
    }


def estimate(report_id, lead_seconds, error_seconds, source="MANUAL", **fields):
    estimated_time = NOON + timedelta(seconds=error_seconds)
    return report(
        report_id,
        -lead_seconds,
        liveEstimateTime=estimated_time,
        estimateSource=source,
        **fields,
    )


def test_not_null_check_flags_null_key_part_twice_and_allows_empty_strings(ask):
    runs = [run(None), run(2, operatorShortCode=""), run(3, departureDate=None)]
    runs += [run(4, operatorShortCode=None)] * 2
    assert_rows(
        ask("not_null_offenders", runs).select("column_name", "trainNumber"),
        [("trainNumber", None), ("route_sk", None), ("route_sk", 3)]
        + [("operatorShortCode", 4)] * 2,
    )


def test_duplicate_key_check_distinguishes_duplicates_from_versions_and_ignores_null_keys(
    ask,
):
    def make_route_key(train):
        return md5(f"{train}{DAY}10".encode()).hexdigest()

    runs = [run(1), run(None), run(3, version=None)] * 2 + [run(4)]
    runs += [run(2, version=version) for version in (5, None, 9, 9)]
    assert_rows(
        ask("duplicate_key_offenders", runs),
        [
            (make_route_key(1), 2, 1, 1, 1),
            (make_route_key(2), 4, 2, 5, 9),
            (make_route_key(3), 2, 0, None, None),
        ],
    )


def test_timetable_type_check_is_case_and_whitespace_sensitive(ask):
    runs = [
        run(1, timetableType=value) for value in ("ADHOC", None, "regular", "ADHOC ")
    ]
    runs += [run(2, day="2023-04-30", timetableType="regular")] * 2
    runs += [run(3, timetableType="", departureDate=None)]
    assert_rows(
        ask("accepted_values_offenders", runs),
        [
            ("regular", 3, "2023-04-30", DAY),
            ("ADHOC ", 1, DAY, DAY),
            ("", 1, None, None),
        ],
    )


def test_layer_reconciliation_includes_trains_dropped_downstream(ask):
    """Train 1's duplicate events interleave, so its route ends at HKI and is excluded from gold."""
    runs = [run(1, CORRIDOR_TRIP)] * 2 + [run(4, CORRIDOR_TRIP)]
    runs += [run(2), run(2, day="2023-05-02", timeTableRows=None)]
    runs += [
        run(3, "KUO D 06:00 0; HKI A 09:00 0"),
        run(None, "KUO D 07:00 0; HKI A 10:00 0"),
    ]
    assert_rows(
        ask("layer_reconciliation", runs),
        [
            (1, 2, 1, 0, 8, 3, 1, 0),
            (4, 1, 1, 0, 4, 3, 1, 1),
            (2, 2, 2, 2, 0, 0, 0, 0),
            (3, 1, 1, 0, 2, 2, 1, 0),
            (None, 1, 0, 0, 2, 1, 1, 0),
        ],
    )


def test_estimate_accuracy_uses_corrected_actual_time_and_exact_lead_time(ask):
    reports = [
        report(1, 10, actualTime=NOON + timedelta(hours=1)),
        report(2, 10, actualTime=NOON),
    ]
    reports += [
        estimate(3, 299, 60),
        estimate(4, 1, -62),
        estimate(4, 1, -62),
        estimate(5, 0, 9),
    ]
    reports += [
        estimate(6, 300, -60),
        estimate(7, 900, 61),
        estimate(8, 1800, 0, source=None),
    ]
    reports += [estimate(9, 100, 5, event_pos=1), estimate(10, 100, 5, event_pos=None)]
    assert_rows(
        ask("live_estimate_accuracy", [], stop_reports=reports),
        [
            ("MANUAL", "under_5", 2, -1.0, 61.0, 1),
            ("MANUAL", "under_15", 1, -60.0, 60.0, 1),
            ("MANUAL", "under_30", 1, 61.0, 61.0, 0),
            (None, "30_plus", 1, 0.0, 0.0, 1),
        ],
    )


def test_stations_passed_so_far_preserves_nulls_and_repeat_visits(ask):
    loop_trip = "KAJ D 06:00 0; ? A 07:00 0; ? D 07:01 0; KAJ A 08:00 0; KAJ D 08:01 0; KUO D 09:00 0"
    latest_run = changed(
        run(1, loop_trip, version=2), stationUICCode={2: None}, type={5: "departure"}
    )
    result_df = ask(
        "stations_passed_so_far",
        [latest_run, run(1, CORRIDOR_TRIP), run(None, loop_trip)],
    )
    assert_rows(
        result_df.select("event_pos", "departure_no", "stop_ids", "stop_names"),
        [
            (0, 1, [1], ["KAJ"]),
            (2, 2, [1, None], ["KAJ", None]),
            (4, 3, [1, None, 1], ["KAJ", None, "KAJ"]),
        ],
    )
