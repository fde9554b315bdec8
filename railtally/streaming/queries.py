"""Entry points that run each streaming job over all available files of its input table.

Every call starts from a new scratch warehouse and returns the job's stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from railtally.functions.columns import array_size_or_zero
from railtally.sources.warehouse import Warehouse
from railtally.streaming.feed import LiveBronze
from railtally.streaming.jobs import StreamJob
from railtally.streaming.run_reports import (
    DelayAlerts,
    LiveCorridorTrips,
    LiveStops,
    ReportArchive,
)
from railtally.streaming.run_versions import CheckCounters, LatestRunState, SilentTrains
from railtally.streaming.station_reports import DelayWindows, DisruptionSessions

JOBS = {
    job.table.name: job
    for job in (
        LiveBronze(),
        LatestRunState(),
        CheckCounters(),
        SilentTrains(),
        ReportArchive(),
        LiveStops(),
        DelayAlerts(),
        LiveCorridorTrips(),
        DelayWindows(),
        DisruptionSessions(),
    )
}


def _run_catch_up(job: StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    return job.catch_up(Warehouse.scratch(spark), job.source.stream(spark, data_dir))


def stream_latest_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest location and delay of each run."""
    return _run_catch_up(LatestRunState(), spark, data_dir)


def stream_check_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of incoming versions that would fail the bronze quality checks."""
    return _run_catch_up(CheckCounters(), spark, data_dir)


def stream_silent_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running trains that sent no update for over an hour."""
    return _run_catch_up(SilentTrains(), spark, data_dir)


def stream_dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated live stop reports."""
    return _run_catch_up(ReportArchive(), spark, data_dir)


def stream_stop_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported arrival and departure of each run at each station."""
    return _run_catch_up(LiveStops(), spark, data_dir)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for severely delayed runs."""
    return _run_catch_up(DelayAlerts(), spark, data_dir)


def stream_corridor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported departures and arrivals on the default corridor, paired by run."""
    return _run_catch_up(LiveCorridorTrips(), spark, data_dir)


def stream_station_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay statistics per station over one-hour sliding windows."""
    return _run_catch_up(DelayWindows(), spark, data_dir)


def stream_disruption_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of delayed movements at each station."""
    return _run_catch_up(DisruptionSessions(), spark, data_dir)
