"""Streaming jobs that track individual runs using live stop reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.columns import all_not_null
from railtally.functions.events import is_arrival, is_departure, is_punctual
from railtally.functions.keys import RUN_KEY, report_sort_key
from railtally.functions.times import floor_timestamp, minutes
from railtally.models.bronze import with_run_date
from railtally.models.corridor import DEFAULT_CORRIDOR, Corridor
from railtally.operators.joins import join_in_blocks
from railtally.operators.ordered import min_after, with_running
from railtally.sources.inputs import STOP_REPORTS
from railtally.sources.partitions import Scope
from railtally.sources.warehouse import Table, Warehouse
from railtally.streaming.jobs import RecomputingJob, StreamJob

ALERT_THRESHOLD_MINUTES = 10
MAX_TRIP_MINUTES = 24 * 60


def _filter_movements(reports_df: DataFrame) -> DataFrame:
    """Return reports with a non-null run key and actual time, adding the run date."""
    return with_run_date(
        reports_df.filter(all_not_null(*RUN_KEY, "actualTime")).select(
            "report_id",
            "received_at",
            *RUN_KEY,
            "stationShortCode",
            "type",
            "actualTime",
            "differenceInMinutes",
        )
    )


class ReportArchive(StreamJob):
    """Archive deduplicated stop reports.

    Duplicates share a `received_date`, so only that partition is read to detect them.
    """

    source = STOP_REPORTS
    table = Table("bronze", "stop_reports", partition="received_date")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumn("received_date", F.col("received_at").cast("date"))

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_missing(self.table, batch_df, ["report_id"])

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.table)


class LiveStops(RecomputingJob):
    """Track the latest arrival and departure per run and station, including corrections."""

    source = STOP_REPORTS
    table = Table("silver", "live_stops", partition="run_date")
    log = Table("state", "stop_movements", partition="run_date")
    keys = (*RUN_KEY, "stationShortCode")

    def prepare(self, df: DataFrame) -> DataFrame:
        return _filter_movements(df).filter(
            all_not_null("stationShortCode") & (is_arrival() | is_departure())
        )

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        def get_latest_report(condition: Column) -> Column:
            return F.max(
                F.when(
                    condition,
                    F.struct(report_sort_key(), "actualTime", "differenceInMinutes"),
                )
            )

        stops_df = messages_df.groupBy("run_date", *self.keys).agg(
            get_latest_report(is_arrival()).alias("arrival"),
            get_latest_report(is_departure()).alias("departure"),
            F.count("*").alias("reports"),
        )
        return stops_df.select(
            "run_date",
            *self.keys,
            F.col("arrival.actualTime").alias("arrival_actual"),
            F.col("arrival.differenceInMinutes").alias("arrival_lateness"),
            F.col("departure.actualTime").alias("departure_actual"),
            F.col("departure.differenceInMinutes").alias("departure_lateness"),
            "reports",
        )


class DelayAlerts(RecomputingJob):
    """Open an alert when a run's delay reaches the threshold; close it at the next punctual report.

    Reports at or above the threshold that share the same next punctual report form one alert.
    Delays between the punctuality and alert thresholds cannot open or close an alert or set its
    peak delay, so they are filtered out.
    """

    source = STOP_REPORTS
    table = Table("gold", "delay_alerts", partition="run_date")
    log = Table("state", "alert_reports", partition="run_date")
    keys = RUN_KEY

    def prepare(self, df: DataFrame) -> DataFrame:
        affects_alert = is_punctual() | (
            F.col("differenceInMinutes") >= ALERT_THRESHOLD_MINUTES
        )
        return _filter_movements(df).filter(affects_alert).drop("type", "actualTime")

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        with_recovery_df = with_running(
            messages_df,
            RUN_KEY,
            ["received_at", "report_id"],
            floor_timestamp("received_at", 60),
            recovery=min_after(F.when(is_punctual(), report_sort_key())),
        )
        alerts_df = (
            with_recovery_df.filter(~is_punctual())
            .groupBy("run_date", *RUN_KEY, "recovery")
            .agg(
                F.min(F.struct("received_at", "report_id", "stationShortCode")).alias(
                    "opening"
                ),
                F.max("differenceInMinutes").alias("peak_delay"),
            )
        )
        return alerts_df.select(
            F.col("opening.report_id").alias("opening_report_id"),
            *RUN_KEY,
            F.col("opening.received_at").alias("opened_at"),
            F.col("opening.stationShortCode").alias("opened_station"),
            F.col("recovery.received_at").alias("closed_at"),
            "peak_delay",
            "run_date",
        )


class LiveCorridorTrips(StreamJob):
    """Join each reported departure from the origin to the same run's arrivals at the destination.

    A pair is appended as soon as both reports have been received, in either order.
    """

    source = STOP_REPORTS
    table = Table("gold", "live_corridor_trips", partition="run_date")
    log = Table("state", "corridor_movements", partition="run_date")

    def __init__(self, corridor: Corridor = DEFAULT_CORRIDOR):
        self.corridor = corridor

    def prepare(self, df: DataFrame) -> DataFrame:
        station = F.col("stationShortCode")
        return _filter_movements(df).filter(
            (is_departure() & (station == self.corridor.origin))
            | (is_arrival() & (station == self.corridor.destination))
        )

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_missing(self.log, batch_df, ["report_id"])
        movements_df = Scope.of(batch_df, "run_date", RUN_KEY).inside(
            warehouse.read(self.log)
        )
        trip_key = ["departure_report_id", "arrival_report_id"]

        def select_movements(
            condition: Column, prefix: str, time_alias: str
        ) -> DataFrame:
            return movements_df.filter(condition).select(
                *RUN_KEY,
                F.col("report_id").alias(f"{prefix}_report_id"),
                F.col("actualTime").alias(time_alias),
                F.col("differenceInMinutes").alias(f"{prefix}_delay"),
            )

        departures_df = select_movements(is_departure(), "departure", "departed_at")
        arrivals_df = select_movements(is_arrival(), "arrival", "arrived_at")
        travel_time = F.col("arrived_at") - F.col("departed_at")
        detail_cols = ["departed_at", "arrived_at", "departure_delay", "arrival_delay"]
        trips_df = (
            join_in_blocks(departures_df, arrivals_df, RUN_KEY, "departure_report_id")
            .filter(
                (travel_time > minutes(0)) & (travel_time <= minutes(MAX_TRIP_MINUTES))
            )
            .select(*trip_key, *RUN_KEY, *detail_cols)
        )
        warehouse.append_missing(self.table, with_run_date(trips_df), trip_key)
