"""Generate synthetic test data for a small rail network with a wide range of data quality issues.

Low-cardinality trains, stations and times make ties, overlaps and boundary values common. Only the
source feed's guarantees are enforced: rows with the same key are exact duplicates, and scheduled
times are parseable or null.
"""

import json
from datetime import UTC, date, datetime, timedelta, timezone
from random import Random

from tests.builders import make_response

STATIONS = [
    "KAJ",
    "KUO",
    "PSL",
    "HKI",
    "XPSL",
    "KAJX",
    "ÄÖ",
    "TPE",
    "ISLE",
    "ISLET",
    "CLOSED",
]
ROUTES = [
    ["KAJ", "KUO", "PSL", "HKI"],
    ["KAJ", "ÄÖ", "KUO", "TPE", "PSL", "HKI"],
    ["HKI", "PSL", "TPE", "KUO", "KAJ"],
    ["HKI", "PSL", "HKI", "PSL", "HKI", "PSL"],
    ["KAJ", "XPSL", "HKI"],
    ["KAJX", "KAJ", "KUO", "TPE", "PSL"],
    ["ISLE", "ISLET"],
    ["KUO", "PSL", "TPE", "ÄÖ"],
]
DAYS = [
    "2023-03-19",
    "2023-03-26",
    "2023-04-02",
    "2023-04-16",
    "2023-04-17",
    "2023-04-18",
]
BAD_DAYS = [None, "", "2023-02-30", " 2023-04-17", "2023-4-2"]
BAD_TIMES = [None, "", "n/a", "2023-02-30T10:00:00Z", "2023-04-17 10:00:00"]
DELAYS = [-3, 0, 1, 5, 6, 7, 9, 10, 12, 30]


class Railway:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def final_runs(self) -> list[dict]:
        """Generate run versions with a mix of keys that do and do not match the stop reports."""
        days = ["2023-03-25", "2023-03-26", "2023-03-27"]
        return [
            version
            | {"trainNumber": i % 4 or None, "departureDate": days[i % 3], "version": i}
            for i, version in enumerate(self.versions(30))
        ]

    def tables(self) -> dict[str, list[dict]]:
        return {
            "train_runs": self.versions(260),
            "run_updates": self.updates(),
            "feed_responses": self.responses(),
            "stop_reports": self.reports(),
            "final_runs": self.final_runs(),
            "stations": [
                {
                    "stationShortCode": code,
                    "stationUICCode": min(index, 9),
                    "stationName": code.title(),
                }
                for index, code in enumerate(STATIONS)
            ],
            "cause_codes": [
                {
                    "cause_id": index,
                    "thirdCategoryCode": code,
                    "validFrom": start,
                    "validTo": end,
                }
                for index, (code, start, end) in enumerate(
                    [
                        ("T1", "2023-01-01", None),
                        ("T1", "2023-04-02", "2023-04-16"),
                        ("T2", "2023-03-26", "2023-04-02"),
                        (None, "2023-01-01", None),
                    ]
                )
            ],
            "corridors": [
                {
                    "corridor_id": index,
                    "origin": origin,
                    "destination": dest,
                    "category": category,
                }
                for index, (origin, dest, category) in enumerate(
                    [
                        ("KAJ", "PSL", "Long-distance"),
                        ("KAJ", "PSL", "Long-distance"),
                        ("KAJ", "PSL", None),
                        ("K.J", "PSL", "Long-distance"),
                        ("KAJ,KUO", "SL", "Long-distance"),
                        ("HKI", "HKI", "Commuter"),
                        ("HKI", "KUO", "Commuter"),
                        ("IS", "LE", "Cargo"),
                        ("CLOSED", "HKI", "Cargo"),
                    ]
                )
            ],
        }

    def mostly(self, default, *alternatives, rate: float = 0.04):
        return (
            self.random.choice(alternatives) if self.random.random() < rate else default
        )

    def time_text(self, timestamp: datetime) -> str:
        tz = timezone(timedelta(minutes=self.mostly(0, 180, -210, rate=0.2)))
        return (
            timestamp.replace(tzinfo=UTC)
            .astimezone(tz)
            .isoformat()
            .replace("+00:00", "Z")
        )

    def cause(self) -> dict | None:
        choice = self.random.choice
        cause = {
            "categoryCode": self.mostly(choice("AB"), None),
            "detailedCategoryCode": self.mostly(choice(["A1", "A2", "B1", "Ä1"]), None),
            "thirdCategoryCode": choice(["T1", "T2", "T3", None]),
            "description": self.mostly(None, 'a "quoted"\tline\n\x1f/ä', rate=0.3),
            "passengerTerm": self.mostly(None, {}, {"fi": "Sää"}, rate=0.3),
        }
        return self.mostly(cause, None)

    def event(
        self, station: str, event_type: str, scheduled: datetime, rate: float
    ) -> dict | None:
        choice = self.random.choice
        delay = choice(DELAYS)
        actual = scheduled + timedelta(
            minutes=delay, seconds=self.mostly(0, 0.5, 60, 61, rate=0.2)
        )
        actual += timedelta(days=self.mostly(0, 1, 2, rate=0.01))
        ready_time = self.time_text(scheduled + timedelta(minutes=choice([-2, 0, 1])))
        event = {
            "stationShortCode": self.mostly(
                station, None, station.lower(), "KAJ,PSL", rate=rate
            ),
            "stationUICCode": self.mostly(
                min(STATIONS.index(station), 9), None, 2, 77, rate=rate
            ),
            "type": self.mostly(
                event_type, None, "ARRIVAL", "DEPARTURE", "arrival", rate=rate
            ),
            "trainStopping": self.mostly(True, False, None, rate=0.1),
            "commercialStop": self.mostly(True, False, None, rate=0.1),
            "commercialTrack": self.mostly("1", "2", "", None, rate=0.2),
            "cancelled": self.mostly(False, True, None, rate=0.1),
            "scheduledTime": self.mostly(
                self.time_text(scheduled), None, rate=rate / 2
            ),
            "actualTime": self.mostly(self.time_text(actual), *BAD_TIMES),
            "differenceInMinutes": self.mostly(delay, None, None, 1440, rate=0.15),
            "causes": self.mostly(
                [self.cause() for _ in range(choice([0, 0, 0, 1, 2]))], None
            ),
            "trainReady": self.mostly(
                None,
                {
                    "source": choice(["CAB", None]),
                    "accepted": choice([True, True, None]),
                    "timestamp": ready_time,
                },
                rate=0.3,
            ),
        }
        return self.mostly(event, None, rate=rate / 3)

    def run(self, train: int, day: str, rate: float) -> dict:
        choice = self.random.choice
        route = self.mostly(ROUTES[train % len(ROUTES)], *ROUTES, rate=rate * 3)
        scheduled = datetime.fromisoformat(day) + timedelta(
            hours=choice([0, 1, 1, 23]), minutes=choice([0, 30, 45])
        )
        events = []
        for from_station, to_station in zip(route, route[1:]):
            events.append(self.event(from_station, "DEPARTURE", scheduled, rate))
            scheduled += timedelta(
                minutes=self.mostly(choice([3, 6, 15]), 0, -6, rate=rate)
            )
            events.append(self.event(to_station, "ARRIVAL", scheduled, rate))
            scheduled += timedelta(minutes=choice([0, 3, 3, 15]))
        category = ["Long-distance", "Long-distance", "Commuter", "Commuter"][train % 4]
        return {
            "trainNumber": self.mostly(train, None, rate=rate),
            "departureDate": self.mostly(day, *BAD_DAYS, rate=rate * 2),
            "operatorUICCode": self.mostly(10 + train % 2, None, 12, 12, rate=rate * 3),
            "operatorShortCode": self.mostly("op", None, rate=rate),
            "trainCategory": self.mostly(
                category, None, "Cargo", "commuter", rate=rate * 2
            ),
            "commuterLineID": choice(["Z", "Z", "Z", "", None]),
            "runningCurrently": choice([True, True, False, None]),
            "cancelled": self.mostly(False, True, None, rate=0.1),
            "version": self.mostly(self.random.randrange(8), None, rate=0.1),
            "timetableType": self.mostly(
                "REGULAR", "ADHOC", "regular", "", None, rate=rate * 3
            ),
            "timeTableRows": self.mostly(
                events, None, [], events[:-1], events[:1], rate=rate * 2
            ),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def distinct_versions(self, count: int, days: list[str]) -> list[dict]:
        """Generate deduplicated run versions, injecting data errors for train numbers below 16.

        Includes two runs with different natural keys that collide on `route_sk`.
        """
        trains = [self.random.randrange(28) for _ in range(count)]
        runs = [
            self.run(train, self.random.choice(days), 0.05 * (train < 16))
            for train in trains
        ]
        runs.append(self.run(24, "2023-04-17", 0))
        runs.append(
            self.run(24, "2023-04-17", 0)
            | {"trainNumber": 2, "departureDate": "42023-04-17"}
        )
        runs.append(self.run(30, "2023-04-17", 0) | {"trainCategory": "Cargo"})
        key_columns = ("trainNumber", "departureDate", "operatorUICCode", "version")
        return list(
            {tuple(run[column] for column in key_columns): run for run in runs}.values()
        )

    def versions(self, count: int) -> list[dict]:
        return self.with_copies(self.distinct_versions(count, DAYS))

    def updates(self) -> list[dict]:
        start = datetime(2023, 4, 17, 21)
        return self.with_copies(
            [
                run
                | {
                    "published_at": start
                    + timedelta(minutes=30 * self.random.randrange(12))
                }
                for run in self.distinct_versions(170, [*DAYS[-2:], "2023-04-19"])
            ]
        )

    def responses(self) -> list[dict]:
        """Generate feed responses, bad records first so the last staged payload loads cleanly."""
        rows = []
        for feed in range(3):
            for day in ["2023-03-31", "2023-04-02", "2023-04-17", "2023-04-18"]:

                def make_body() -> list[dict]:
                    trains = self.random.sample(range(8 * feed, 8 * feed + 8), 5)
                    return [
                        self.run(train, day, 0) | {"seatCount": train}
                        for train in trains
                    ]

                runs = make_body()
                bodies = [
                    runs
                    + [
                        runs[0] | {"version": 9},
                        runs[1] | {"trainNumber": "12"},
                        7,
                        None,
                    ],
                    [make_body()[0] | {"timeTableRows": [{"causes": [{"id": 1.5}]}]}],
                    make_body(),
                    self.mostly(
                        json.dumps(make_body(), indent=1, ensure_ascii=False),
                        "[]",
                        " [ ]\n",
                        rate=0.3,
                    ),
                    self.random.choice(
                        [None, "", "{}", "null", "[1] x", "[{'a': 1}]", '[{"a":']
                    ),
                ]
                for body in bodies:
                    if day == "2023-04-02" and body is bodies[3]:
                        body = "[]"
                    fetched_at = datetime(2023, 5, 1) + timedelta(
                        minutes=50 * (len(rows) // 2)
                    )
                    rows.append(
                        make_response(len(rows), body, day, feed, fetched_at=fetched_at)
                    )
                rows.append(
                    make_response(
                        len(rows),
                        "[]",
                        day,
                        feed,
                        http_status=self.mostly(500, None, rate=0.5),
                    )
                )
        rows.append(make_response(len(rows), None, "2023-04-19", 7, http_status=None))
        return self.with_copies(rows)

    def reports(self) -> list[dict]:
        choice = self.random.choice
        start = datetime(2023, 3, 25, 20)

        def random_timestamp() -> datetime:
            offset = timedelta(
                days=self.mostly(0, 1, rate=0.2),
                microseconds=self.mostly(0, 1, rate=0.2),
            )
            return start + timedelta(minutes=5 * self.random.randrange(100)) + offset

        return self.with_copies(
            [
                {
                    "report_id": report_id,
                    "received_at": random_timestamp(),
                    "trainNumber": self.mostly(choice([1, 2, 3]), None),
                    "departureDate": self.mostly(
                        str(date(2023, 3, choice([25, 26]))), *BAD_DAYS, rate=0.1
                    ),
                    "operatorUICCode": self.mostly(10, None, 11),
                    "event_pos": self.mostly(choice(range(4)), None),
                    "stationShortCode": self.mostly(
                        choice(["KAJ", "PSL", "PSL", "KUO"]), None, "psl"
                    ),
                    "type": self.mostly(
                        choice(["ARRIVAL", "DEPARTURE"]), None, "PASSING"
                    ),
                    "liveEstimateTime": choice([random_timestamp(), None]),
                    "estimateSource": choice(["MODEL", "STAFF", None]),
                    "actualTime": self.mostly(random_timestamp(), None, rate=0.3),
                    "differenceInMinutes": self.mostly(choice(DELAYS), None),
                }
                for report_id in range(500)
            ]
        )
