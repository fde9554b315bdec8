"""Direct connections between stations, and the minimum number of rides to reach each station.

Runs are first reduced to their distinct stopping patterns. Station pairs are then generated once
per pattern rather than per run, and repeat visits to a station are counted instead of exploded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import fingerprint
from railtally.functions.events import (
    is_passenger_train,
    is_arrival,
    is_departure,
    is_punctual,
    select_passenger_events,
)
from railtally.functions.times import epoch_seconds
from railtally.operators.graph import shortest_paths
from railtally.operators.runs import current_runs, explode_events


def _explode_direct_rides(patterns: DataFrame) -> DataFrame:
    """Pair each `arrival` in a pattern's `calls` with every other `origin` departed from earlier.

    `boardings` lists the departures from that origin which precede the arrival.
    """
    origin = F.col("origin")
    arrival = F.col("arrival")
    departures = F.filter("calls", lambda event: is_departure(event["type"]))
    arrivals = F.filter("calls", lambda event: is_arrival(event["type"]))
    return (
        patterns.select(departures.alias("departures"), arrivals.alias("arrivals"))
        .withColumn(
            "origin", F.explode(F.array_distinct("departures.stationShortCode"))
        )
        .withColumn(
            "own",
            F.filter("departures", lambda event: event.stationShortCode == origin),
        )
        .withColumn("arrival", F.explode("arrivals"))
        .filter(arrival.stationShortCode != origin)
        .filter(arrival.event_pos > F.array_min("own.event_pos"))
        .select(
            origin,
            arrival,
            F.filter("own", lambda event: event.event_pos < arrival.event_pos).alias(
                "boardings"
            ),
        )
    )


def compute_station_pair_punctuality(runs: DataFrame) -> DataFrame:
    """Compute trip counts, arrival delays and fastest scheduled time per direct station pair."""
    delay = F.col("differenceInMinutes")
    runs_with_offsets = (
        current_runs(
            runs, select_passenger_events("scheduledTime", "differenceInMinutes")
        )
        .withColumn(
            "times", F.transform("events.scheduledTime", lambda ts: epoch_seconds(ts))
        )
        .withColumn("start", F.array_min("times"))
        .select(
            "events.stationShortCode",
            "events.type",
            F.transform("times", lambda time: time - F.col("start")).alias("offset"),
            "events.differenceInMinutes",
        )
    )
    pattern_columns = ["stationShortCode", "type", "offset"]
    events = explode_events(
        runs_with_offsets.select(
            fingerprint(F.struct(*pattern_columns)).alias("pattern"),
            F.arrays_zip(*pattern_columns, delay).alias("events"),
        )
    )
    event_stats = events.groupBy("pattern", "event_pos", *pattern_columns).agg(
        F.count("*").alias("runs"),
        F.count(delay).alias("measured"),
        F.count_if(is_punctual(delay)).alias("punctual"),
        F.sum(delay).alias("minutes"),
    )
    patterns = event_stats.groupBy("pattern").agg(
        F.collect_list(F.struct(*event_stats.columns[1:])).alias("calls")
    )

    def sum_over_trips(metric: str) -> Column:
        return F.sum(F.array_size("boardings") * F.col("arrival")[metric])

    arrival_offset = F.col("arrival.offset")
    min_duration = arrival_offset - F.array_max(
        F.filter("boardings.offset", lambda offset: offset < arrival_offset)
    )
    return (
        _explode_direct_rides(patterns)
        .withColumn("quickest", min_duration)
        .groupBy("origin", F.col("arrival.stationShortCode").alias("destination"))
        .agg(
            sum_over_trips("runs").alias("trips"),
            sum_over_trips("measured").alias("measured"),
            sum_over_trips("punctual").alias("punctual"),
            F.try_divide(sum_over_trips("minutes"), sum_over_trips("measured")).alias(
                "mean_arrival_delay"
            ),
            F.min("quickest").alias("fastest_seconds"),
        )
    )


def compute_min_rides(runs: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the fewest passenger trains from each `origin` to each station, ignoring timing."""
    passenger_events = F.when(is_passenger_train(), select_passenger_events())
    indexed_events = F.transform(
        "events", lambda event, pos: event.withField("event_pos", pos)
    )
    patterns = (
        current_runs(runs, passenger_events.alias("events"))
        .select("events")
        .distinct()
        .select(indexed_events.alias("calls"))
    )
    direct_edges = (
        _explode_direct_rides(patterns)
        .select(
            F.col("origin").alias("source"),
            F.col("arrival.stationShortCode").alias("target"),
        )
        .distinct()
        .withColumn("weight", F.lit(1))
    )
    paths = shortest_paths(
        origins.select("origin").distinct(), direct_edges, steps_at_once=3
    )
    return paths.filter(F.col("hops") > 0).select(
        "origin", F.col("node").alias("stationShortCode"), F.col("hops").alias("rides")
    )
