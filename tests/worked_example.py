"""Eight synthetic runs covering the models' edge cases, with hand-computed expected gold rows."""

from datetime import date

from tests.builders import run

GOLD_ROWS = [
    (1, date(2023, 5, 1), 4, 7),
    (1, date(2023, 5, 2), 0, 0),
    (2, date(2023, 5, 1), -2, 0),
    (2, date(2023, 5, 2), 0, 10),
    (5, date(2023, 5, 1), 0, 0),
]


def build_example_runs() -> list[dict]:
    late = run(
        1,
        "KAJ D 06:00 4; KUO A 08:00 6; KUO D 08:05 5; PSL A 12:00 7; PSL D 12:01 7; HKI A 12:06 9",
    )
    for event in late["timeTableRows"][1:3]:
        event["causes"] = [{"categoryCode": "X"}]
    early = run(
        1,
        "KAJ D 06:00 -1; KUO A 08:00 0; KUO D 08:05 0;"
        "PSL A 12:00 -3; PSL D 12:01 -2; HKI A 12:06 -2",
        "2023-05-02",
    )
    overnight = run(2, "KAJ D 23:00 -2; PSL A 29:00 10; PSL D 29:01 10; HKI A 29:06 11")
    cargo = run(3, "KAJ D 07:00 30; PSL A 13:00 30; PSL D 13:01 30; HKI A 13:06 30")
    ends_at_destination = run(
        4, "KAJ D 09:00 1; KUO A 11:00 1; KUO D 11:05 1; PSL A 15:00 1"
    )
    cancelled = run(5, "KAJ D 10:00 -; PSL A 16:00 -; PSL D 16:01 -; HKI A 16:06 -")
    round_trip = run(6, "HKI D 10:00 1; PSL A 10:05 2; PSL D 10:05 2; HKI A 10:11 3")
    return [
        late,
        early,
        overnight,
        cargo | {"trainCategory": "Cargo"},
        ends_at_destination,
        cancelled | {"cancelled": True},
        round_trip | {"trainCategory": "Commuter"},
        run(7),
    ]
