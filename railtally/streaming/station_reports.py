"""Streaming jobs that aggregate live stop reports by station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import is_true, all_not_null
from railtally.functions.events import is_late
from railtally.functions.times import each_day, floor_timestamp, minutes
from railtally.operators.joins import join_skew_aware
from railtally.sources.inputs import STOP_REPORTS
from railtally.sources.partitions import Scope
from railtally.sources.scratch import materialize
from railtally.sources.warehouse import Table, Warehouse
from railtally.streaming.jobs import StreamJob

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
SESSION_GAP_MINUTES = 30

_STATION_COL = "stationShortCode"
_DELAY_COL = "differenceInMinutes"


def _explode_slide_times(time_col: str, direction: int) -> Column:
    """Explode a window into its time buckets (1), or a bucket into its windows' starts (-1)."""
    offsets = range(0, WINDOW_MINUTES, SLIDE_MINUTES)
    return F.explode(
        F.array(*(F.col(time_col) + minutes(direction * offset) for offset in offsets))
    )


def _assign_windows(bucketed_df: DataFrame) -> DataFrame:
    windowed_df = bucketed_df.withColumn(
        "window_start", _explode_slide_times("slot", -1)
    )
    return windowed_df.withColumn("window_date", F.col("window_start").cast("date"))


def _explode_station_days(
    ranges_df: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    return ranges_df.withColumn(
        "day", each_day(start_time.cast("date"), end_time.cast("date"))
    )


class DelayWindows(StreamJob):
    """Aggregate reported delays per station over one-hour windows that slide every 15 minutes.

    A batch recomputes only the windows containing its reports, using the logged reports in those
    windows' 15-minute buckets.
    """

    source = STOP_REPORTS
    table = Table("gold", "station_delay_windows", partition="window_date")
    log = Table("state", "windowed_reports", partition="day")

    def prepare(self, df: DataFrame) -> DataFrame:
        bucket = floor_timestamp("actualTime", SLIDE_MINUTES)
        return df.filter(all_not_null(_STATION_COL, "actualTime", _DELAY_COL)).select(
            "report_id",
            _STATION_COL,
            _DELAY_COL,
            bucket.alias("slot"),
            bucket.cast("date").alias("day"),
        )

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_missing(self.log, batch_df, ["report_id"])
        window_scope = Scope.of(
            _assign_windows(batch_df), "window_date", [_STATION_COL, "window_start"]
        )
        buckets_df = window_scope.groups.withColumn(
            "slot", _explode_slide_times("window_start", 1)
        )
        buckets_df = buckets_df.withColumn("day", F.col("slot").cast("date"))
        reports_df = Scope.of(buckets_df, "day", [_STATION_COL, "slot"]).inside(
            warehouse.read(self.log)
        )
        summary_df = (
            _assign_windows(reports_df)
            .groupBy("window_date", _STATION_COL, "window_start")
            .agg(
                F.count("*").alias("reports"),
                F.count_if(is_late()).alias("late"),
                F.avg(_DELAY_COL).alias("mean_delay"),
                F.max(_DELAY_COL).alias("max_delay"),
            )
        )
        warehouse.replace_groups(
            self.table, window_scope, window_scope.inside(summary_df)
        )


def sessionize_reports(reports_df: DataFrame) -> DataFrame:
    """Group each station's reports into sessions separated by gaps of over 30 minutes.

    Reports in the same 30-minute bucket always share a session. Only the buckets are sorted, so
    the window function processes at most 48 rows per day, even for the busiest station.
    """
    bucket_key = [_STATION_COL, "slot"]
    bucketed_df = reports_df.withColumn(
        "slot", floor_timestamp("actualTime", SESSION_GAP_MINUTES)
    )
    station_window = Window.partitionBy(_STATION_COL).orderBy("slot")
    continues_session = F.col("first") - F.lag("last").over(station_window) <= minutes(
        SESSION_GAP_MINUTES
    )
    session_starts_df = (
        bucketed_df.groupBy(*bucket_key)
        .agg(F.min("actualTime").alias("first"), F.max("actualTime").alias("last"))
        .withColumn("opens_at", F.when(~is_true(continues_session), F.col("first")))
        .select(*bucket_key, F.max("opens_at").over(station_window).alias("started_at"))
    )
    return (
        join_skew_aware(bucketed_df, session_starts_df, bucket_key)
        .groupBy(_STATION_COL, "started_at")
        .agg(
            F.max("actualTime").alias("ended_at"),
            F.count("*").alias("reports"),
            F.count_distinct("trainNumber").alias("trains"),
            F.max(_DELAY_COL).alias("max_delay"),
        )
    )


class DisruptionSessions(StreamJob):
    """Sessionize delayed movements per station. A late-arriving report may merge two sessions.

    For each station, a batch recomputes the time range from its first to its last report, extended
    to cover stored sessions within the session gap. No session crosses the range boundaries, so
    the sessions in it can be rebuilt from the logged reports in that range. `calendar` indexes
    each session by every day it overlaps, so nearby sessions are found without scanning other days.
    """

    source = STOP_REPORTS
    table = Table("gold", "disruption_episodes", partition="day")
    log = Table("state", "late_reports", partition="day")
    calendar = Table("state", "episode_days", partition="day")

    def prepare(self, df: DataFrame) -> DataFrame:
        day = F.col("actualTime").cast("date").alias("day")
        delayed_df = df.filter(all_not_null(_STATION_COL, "actualTime") & is_late())
        return delayed_df.select(
            "report_id", _STATION_COL, "trainNumber", "actualTime", _DELAY_COL, day
        )

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_missing(self.log, batch_df, ["report_id"])
        log_df = warehouse.read(self.log)
        if not warehouse.has(self.table):
            sessions_df = self._dated_episodes(log_df)
            warehouse.replace(self.calendar, self._on_each_day(sessions_df))
            warehouse.replace(self.table, sessions_df)
            return

        ranges_df = self._reopened_spans(
            batch_df, warehouse.read_for_update(self.calendar)
        )
        scope = Scope.of(
            _explode_station_days(ranges_df, F.col("since"), F.col("until")),
            "day",
            [_STATION_COL],
        )

        def is_in_range(time_col: str) -> Column:
            return F.col(time_col).between(F.col("since"), F.col("until"))

        reports_df = (
            scope.inside(log_df)
            .join(ranges_df, _STATION_COL)
            .filter(is_in_range("actualTime"))
        )
        sessions_df = self._dated_episodes(reports_df)
        for table, updates_df in (
            (self.table, sessions_df),
            (self.calendar, self._on_each_day(sessions_df)),
        ):
            stored_df = warehouse.read_for_update(table)
            unchanged_df = (
                scope.inside(stored_df)
                .join(ranges_df, _STATION_COL)
                .filter(~is_in_range("started_at"))
            )
            warehouse.replace_groups(
                table,
                scope,
                updates_df.unionByName(unchanged_df.select(updates_df.columns)),
            )

    @staticmethod
    def _dated_episodes(reports_df: DataFrame) -> DataFrame:
        return materialize(
            sessionize_reports(reports_df).withColumn(
                "day", F.col("started_at").cast("date")
            )
        )

    @staticmethod
    def _on_each_day(sessions_df: DataFrame) -> DataFrame:
        ranges_df = sessions_df.select(_STATION_COL, "started_at", "ended_at")
        return _explode_station_days(ranges_df, F.col("started_at"), F.col("ended_at"))

    @staticmethod
    def _reopened_spans(batch_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
        gap = minutes(SESSION_GAP_MINUTES)
        first, last = F.col("first"), F.col("last")
        batch_ranges_df = batch_df.groupBy(_STATION_COL).agg(
            F.min("actualTime").alias("first"), F.max("actualTime").alias("last")
        )
        lookup_scope = Scope.of(
            _explode_station_days(batch_ranges_df, first - gap, last + gap),
            "day",
            [_STATION_COL],
        )
        within_gap = (F.col("ended_at") >= first - gap) & (
            F.col("started_at") <= last + gap
        )
        return materialize(
            batch_ranges_df.join(lookup_scope.inside(calendar_df), _STATION_COL, "left")
            .groupBy(_STATION_COL)
            .agg(
                F.min(F.least(first, F.when(within_gap, F.col("started_at")))).alias(
                    "since"
                ),
                F.max(F.greatest(last, F.when(within_gap, F.col("ended_at")))).alias(
                    "until"
                ),
            )
        )
