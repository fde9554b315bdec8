"""Audits of the nested data in runs, which the column-level checks do not cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, array_size_or_zero, all_not_null
from railtally.functions.events import (
    ARRIVAL,
    DEPARTURE,
    select_event_fields,
    run_causes,
)
from railtally.functions.keys import RUN_KEY
from railtally.functions.times import epoch_seconds
from railtally.operators.frames import with_columns_no_pushdown
from railtally.operators.joins import broadcast_if_small
from railtally.operators.runs import (
    get_all_events,
    get_current_events,
    current_runs,
    explode_adjacent_pairs,
)

DELAY_TOLERANCE_SECONDS = 60


def find_event_sequence_defects(runs: DataFrame) -> DataFrame:
    """Find current runs that do not follow DEPARTURE, (ARRIVAL, DEPARTURE)*, ARRIVAL in time order.

    The route and stop models assume that pattern. Returns one row per run and defect, with its
    number of `occurrences` and, for event-level defects, the first position.
    """
    event_count = F.col("size")
    position = F.col("event_pos")
    event = F.col("here")
    next_event = F.col("following")
    expects_departure = position % 2 == 0
    expected_type = F.when(expects_departure, DEPARTURE).otherwise(ARRIVAL)
    station_changed = all_not_null(
        next_event
    ) & ~next_event.stationShortCode.eqNullSafe(event.stationShortCode)

    # Map each defect to its condition on an adjacent pair of events and the position to report.
    defect_rules = {
        "no_events": (event_count == 0, F.lit(None)),
        "odd_count": ((event_count % 2 == 1) & (position == 0), F.lit(None)),
        "wrong_type": (
            all_not_null(event) & ~event["type"].eqNullSafe(expected_type),
            position,
        ),
        "station_mismatch": (~expects_departure & station_changed, position + 1),
        "time_missing": (all_not_null(event) & event.time.isNull(), position),
        "time_backwards": (next_event.time < event.time, position + 1),
    }
    defect_exprs = [
        F.when(
            condition,
            F.struct(F.lit(defect).alias("defect"), defect_pos.cast("int").alias("at")),
        )
        for defect, (condition, defect_pos) in defect_rules.items()
    ]
    # Pad runs that have no events with a null event, so that they still produce a row to report.
    events_with_time = F.transform(
        "events", lambda e: e.withField("time", epoch_seconds(e.scheduledTime))
    )
    padded_runs = current_runs(
        runs, select_event_fields("type", "stationShortCode", "scheduledTime")
    ).select(
        *RUN_KEY,
        array_size_or_zero("events").alias("size"),
        F.when(array_size_or_zero("events") > 0, events_with_time)
        .otherwise(F.array(F.lit(None)))
        .alias("events"),
    )
    return (
        explode_adjacent_pairs(padded_runs, "here", "following")
        .filter(all_not_null(F.coalesce(*defect_exprs)))
        .select(*RUN_KEY, F.inline(F.array(*defect_exprs)))
        .filter(all_not_null("defect"))
        .groupBy(*RUN_KEY, "defect")
        .agg(F.count("*").alias("occurrences"), F.min("at").alias("first_pos"))
    )


def find_inconsistent_delays(runs: DataFrame) -> DataFrame:
    """Find events whose delay is `missing`, or a `mismatch` with actual minus scheduled time."""
    fields = ["stationShortCode", "scheduledTime", "actualTime", "differenceInMinutes"]
    events = with_columns_no_pushdown(
        get_current_events(runs, fields),
        computed_seconds=epoch_seconds("actualTime") - epoch_seconds("scheduledTime"),
    )
    reported_minutes = F.col("differenceInMinutes")
    computed_seconds = F.col("computed_seconds")
    problem = F.when(reported_minutes.isNull(), "missing").when(
        F.abs(reported_minutes * 60.0 - computed_seconds) > DELAY_TOLERANCE_SECONDS,
        "mismatch",
    )
    return events.select(
        *RUN_KEY,
        "event_pos",
        "stationShortCode",
        reported_minutes.alias("reported_minutes"),
        computed_seconds,
        problem.alias("problem"),
    ).filter(all_not_null(computed_seconds, "problem"))


def find_unregistered_stations(runs: DataFrame, stations: DataFrame) -> DataFrame:
    """Find station code and id pairs missing from `stations`, and suggest a code based on the id."""
    code_col = "stationShortCode"
    id_col = "stationUICCode"
    station_lookup = broadcast_if_small(stations.select(code_col, id_col))
    unmatched_stations = (
        get_all_events(runs, [code_col, id_col], ["trainNumber"])
        .join(station_lookup, [code_col, id_col], "left_anti")
        .groupBy(code_col, id_col)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("trainNumber").alias("trains"),
        )
    )
    known_codes = stations.select(code_col, F.lit(True).alias("listed"))
    suggested_codes = stations.groupBy(id_col).agg(
        F.min(code_col).alias("suggested_code")
    )
    problem = (
        F.when(F.col(code_col).isNull(), "missing_code")
        .when(is_true("listed"), "id_mismatch")
        .otherwise("unknown_code")
    )
    return (
        unmatched_stations.join(known_codes, code_col, "left")
        .join(suggested_codes, id_col, "left")
        .select(
            code_col,
            id_col,
            problem.alias("problem"),
            "events",
            "trains",
            "suggested_code",
        )
    )


def audit_cause_codes(runs: DataFrame, cause_codes: DataFrame) -> DataFrame:
    """Classify third-level cause codes as `valid`, `out_of_period` or `unlisted` on the run date.

    Occurrences are pre-aggregated by code and date, so only the counts are joined to `cause_codes`.
    """
    code_col = "thirdCategoryCode"
    run_date = F.col("departureDate")
    daily_counts = (
        current_runs(runs, run_causes()[code_col].alias("codes"))
        .select(run_date, F.explode("codes").alias(code_col))
        .filter(all_not_null(code_col))
        .groupBy(code_col, run_date)
        .agg(F.count("*").alias("mentions"))
    )
    in_validity_period = run_date.between(
        F.col("validFrom"), F.coalesce("validTo", run_date)
    )
    enriched_counts = (
        daily_counts.join(cause_codes, code_col, "left")
        .groupBy(code_col, run_date, "mentions")
        .agg(
            F.max(F.when(in_validity_period, F.col("cause_id"))).alias("cause_id"),
            F.count("cause_id").alias("entries"),
        )
    )
    status = (
        F.when(all_not_null("cause_id"), "valid")
        .when(F.col("entries") > 0, "out_of_period")
        .otherwise("unlisted")
    )
    return enriched_counts.groupBy(code_col, status.alias("status"), "cause_id").agg(
        F.sum("mentions").alias("mentions"),
        F.min(run_date).alias("first_date"),
        F.max(run_date).alias("last_date"),
    )
