"""Core table definitions: storage locations, descriptions and column comments."""

from railtally.models.corridor import DEFAULT_CORRIDOR, Corridor
from railtally.sources.warehouse import Table

BRONZE_RUNS = Table(
    "bronze",
    "runs",
    partition="run_date",
    description="Each run as the feed sent it, repeats and superseded versions included.",
    comments={
        "route_sk": "MD5 of train number, date and operator code; null if any of them is.",
        "trainNumber": "The number under which the train runs on each of its days.",
        "departureDate": "Local date on which the run sets out, as the feed spelt it.",
        "operatorUICCode": "International number of the company that runs the train.",
        "operatorShortCode": "Abbreviated name of the company that runs the train.",
        "trainType": "The feed's code for the kind of service.",
        "trainCategory": "Broad class of traffic, such as long-distance, commuter or cargo.",
        "commuterLineID": "Letter of the commuter line; null or empty on other trains.",
        "runningCurrently": "Whether the train was under way when this version was published.",
        "cancelled": "Whether the whole run was called off. Events have flags of their own.",
        "version": "Rises with every change to the run; the highest is current.",
        "timetableType": "REGULAR for a recurring timetable, ADHOC for a one-off.",
        "timetableAcceptanceDate": "When the timetable was approved, as time text.",
        "timeTableRows": "Arrivals and departures in travel order, with times, delays and causes.",
        "run_date": "The day under which the run is filed; null if that is unreadable.",
    },
)

TRAIN_DIMENSION = Table(
    "silver",
    "d_train",
    description="Each train and category, with the stations it has left on all its loaded runs.",
    comments={
        "train_id": "The train's number.",
        "train_category": "A category in which the train has run; each gives a row.",
        "operator_id": "Operator's number at the first route event in this category.",
        "operator_code": "Operator's abbreviation at the first route event in this category.",
        "timetable_type": "Timetable type at the first route event in this category.",
        "stop_ids": "Station numbers of every second event, run after run; termini are left out.",
        "stop_names": "Station codes of the same events as stop_ids, nulls included.",
        "stop_names_string": "The non-null station codes joined by hyphens.",
    },
)

STOP_FACTS = Table(
    "silver",
    "f_stop",
    description="Each run at each station. Repeat visits, copies and versions are merged.",
    comments={
        "stop_sk": "MD5 of route_sk and station code; all events without one share a null row.",
        "train_id": "Number of the train that made the stop.",
        "station_id": "International number of the station.",
        "station_name": "Short code of the station.",
        "arrival_lateness": "Greatest arrival delay in minutes, negative if early.",
        "departure_lateness": "Greatest departure delay in minutes, negative if early.",
        "arrival_schedule": "Scheduled UTC time of the stop's first event, if that is an arrival.",
        "departure_schedule": "Scheduled UTC time of the first event, if that is a departure.",
        "arrival_actual": "Greatest actual arrival time, compared and kept as text.",
        "departure_actual": "Greatest actual departure time, compared and kept as text.",
        "lateness_causes": "Every cause recorded for the stop's events, repeats included.",
    },
)


def gold_table(corridor: Corridor) -> Table:
    def format_delay_comment(event: str) -> str:
        return f"Greatest delay in minutes on {event}; other stops and unknowns count as 0."

    return Table(
        "gold",
        "corridor_timeliness",
        description=(
            f"Daily lateness of each {corridor.category} train"
            f" from {corridor.origin} to {corridor.destination}."
        ),
        comments={
            "train_id": "Number of a train whose route fits the corridor.",
            "day": "UTC date of the scheduled stops; a run over midnight has two.",
            corridor.departure_column: format_delay_comment(
                f"leaving {corridor.origin}"
            ),
            corridor.arrival_column: format_delay_comment(
                f"reaching {corridor.destination}"
            ),
        },
    )


CORRIDOR_TIMELINESS = gold_table(DEFAULT_CORRIDOR)
ALL_CORRIDORS = Table("gold", "all_corridors_timeliness")

TABLE_LINEAGE = {
    BRONZE_RUNS: (),
    TRAIN_DIMENSION: (BRONZE_RUNS,),
    STOP_FACTS: (BRONZE_RUNS,),
    CORRIDOR_TIMELINESS: (TRAIN_DIMENSION, STOP_FACTS),
}
