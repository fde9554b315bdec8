"""Gold: daily train delays at a corridor's origin (departure) and destination (arrival)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.events import LONG_DISTANCE
from railtally.operators.joins import broadcast_if_small, join_skew_aware
from railtally.sources.scratch import materialize


@dataclass(frozen=True)
class Corridor:
    """An origin, destination and train category, with the names of the gold delay columns.

    By default this is Kajaani to Helsinki, with the arrival measured at Pasila, the last station
    before the terminus, because routes in the train dimension exclude the terminus.
    """

    origin: str = "KAJ"
    destination: str = "PSL"
    category: str = LONG_DISTANCE
    departure_column: str = "KAJ_departure_timeliness"
    arrival_column: str = "HKI_arrival_timeliness"

    @property
    def longest_code(self) -> int:
        return max(len(self.origin), len(self.destination))


DEFAULT_CORRIDOR = Corridor()


def _route_string(trains: DataFrame) -> Column:
    is_summary = "route_ends" in trains.columns
    return (
        F.col("route_ends") if is_summary else F.array_join("stop_names", ",")
    ).alias("route")


def _route_matches(origin: Column, destination: Column) -> Column:
    """Check that `route` is the origin, optionally a comma and any text, then the destination.

    Station codes are matched literally. No comma is required before the destination, so a last
    station whose code merely ends with the destination code also matches.
    """
    route = F.col("route")
    after_origin = F.substr(route, F.length(origin) + 2)
    matches_with_comma = route.startswith(
        F.concat(origin, F.lit(","))
    ) & after_origin.endswith(destination)
    return matches_with_comma | (route == F.concat(origin, destination))


def _stop_day() -> Column:
    return (
        F.coalesce("arrival_schedule", "departure_schedule").cast("date").alias("day")
    )


def _delay_at(station: Column | str, delay_col: str) -> Column:
    """Return the delay for a stop at `station`, or 0 for other stations and null delays."""
    return F.coalesce(
        F.when(F.col("station_name") == station, F.col(delay_col)), F.lit(0)
    )


def is_corridor_candidate(corridor: Corridor) -> Column:
    """Build an aggregate prefilter over a train's runs, true for all of `get_corridor_trains`.

    It only checks that the category and both endpoints each occur in some run, which avoids sorting
    events but allows false positives. An endpoint containing a comma can span several stations, so
    only its outermost part is matched.
    """
    station_codes = F.array_join("timeTableRows.stationShortCode", ",")
    return (
        F.bool_or(F.col("trainCategory") == corridor.category)
        & F.bool_or(station_codes.contains(corridor.origin.split(",")[0]))
        & F.bool_or(station_codes.contains(corridor.destination.split(",")[-1]))
    )


def get_corridor_trains(
    trains: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Return the `train_id` of each train whose category and route match the corridor.

    Throughout this module, `trains` is the train dimension or the output of `build_route_summaries`.
    """
    return (
        trains.filter(F.col("train_category") == corridor.category)
        .select("train_id", _route_string(trains))
        .filter(_route_matches(F.lit(corridor.origin), F.lit(corridor.destination)))
        .select("train_id")
    )


def corridor_stops(
    stops: DataFrame, trains: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Return all stops of the corridor's trains, across all their runs.

    The train IDs are materialised eagerly. If small enough they are broadcast, so other stops are
    filtered out before any shuffle.
    """
    train_ids = broadcast_if_small(materialize(get_corridor_trains(trains, corridor)))
    return stops.join(train_ids, "train_id", "left_semi")


def split_delays_by_sign(
    stops: DataFrame, trains: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Return every stop of the corridor's trains, with endpoint delays split into late and early."""
    arrival_delay = _delay_at(corridor.destination, "arrival_lateness")
    departure_delay = _delay_at(corridor.origin, "departure_lateness")
    return corridor_stops(stops, trains, corridor).select(
        "stop_sk",
        "train_id",
        "station_name",
        _stop_day(),
        F.greatest(arrival_delay, F.lit(0)).alias("arrival_late"),
        F.least(arrival_delay, F.lit(0)).alias("arrival_early"),
        F.greatest(departure_delay, F.lit(0)).alias("departure_late"),
        F.least(departure_delay, F.lit(0)).alias("departure_early"),
    )


def corridor_timeliness(
    stops: DataFrame, trains: DataFrame, corridor: Corridor = DEFAULT_CORRIDOR
) -> DataFrame:
    """Return the maximum delay at each endpoint, per corridor train and UTC day.

    Every other stop that day counts as 0, so negative delays only appear on days with no other stop.
    Use `analytics.corridor.compute_trip_delays` to preserve negative and null delays.
    """
    by_day = corridor_stops(stops, trains, corridor).groupBy("train_id", _stop_day())
    return by_day.agg(
        F.max(_delay_at(corridor.origin, "departure_lateness")).alias(
            corridor.departure_column
        ),
        F.max(_delay_at(corridor.destination, "arrival_lateness")).alias(
            corridor.arrival_column
        ),
    )


def compute_timeliness_by_corridor(
    stops: DataFrame, trains: DataFrame, corridors: DataFrame
) -> DataFrame:
    """Compute `corridor_timeliness` for all rows of `corridors` at once, keyed by `corridor_id`.

    Trains are equi-joined to corridors on category and route prefix. The prefix is either the
    origin or, for a route without a comma, the origin and destination concatenated.
    """
    origin = F.col("origin")
    destination = F.col("destination")

    def get_prefix(route: Column) -> Column:
        return F.substring_index(route, ",", 1)

    prefixes = F.array_distinct(
        F.array(get_prefix(origin), get_prefix(F.concat(origin, destination)))
    )
    category = F.col("train_category").alias("category")
    routes = trains.select("train_id", category, _route_string(trains))
    matched_trains = (
        routes.withColumn("start", get_prefix(F.col("route")))
        .join(corridors.withColumn("start", F.explode(prefixes)), ["category", "start"])
        .filter(_route_matches(origin, destination))
        .select("corridor_id", "train_id", "origin", "destination")
    )
    return (
        join_skew_aware(stops, matched_trains, ["train_id"])
        .groupBy("corridor_id", "train_id", _stop_day())
        .agg(
            F.max(_delay_at(origin, "departure_lateness")).alias(
                "departure_timeliness"
            ),
            F.max(_delay_at(destination, "arrival_lateness")).alias(
                "arrival_timeliness"
            ),
        )
    )
