"""Query entry points that run each analysis on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from railtally.analytics import (
    calendars,
    causes,
    corridor,
    estimates,
    occupancy,
    operations,
    punctuality,
    routes,
    sketches,
    stations,
)
from railtally.models.bronze import with_route_key
from railtally.models.corridor import DEFAULT_CORRIDOR
from railtally.models.stops import stop_facts
from railtally.models.trains import build_route_summaries
from railtally.sources.inputs import STATIONS, STOP_REPORTS, TRAIN_RUNS
from railtally.sources.warehouse import Table, Warehouse

ROUTE_HISTORY = Table("silver", "train_route_history")
TRAIN_SKETCHES = Table("silver", "station_train_sketches")
STATION_SCORECARD = Table("gold", "station_daily_punctuality")


def corridor_run_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corridor run's signed delay at the origin and destination."""
    return corridor.compute_trip_delays(TRAIN_RUNS.read(spark, data_dir))


def corridor_delay_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accumulated delay at each station on the default corridor."""
    return corridor.compute_delay_buildup(TRAIN_RUNS.read(spark, data_dir))


def corridor_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay causes recorded for the default corridor's trains, by station.

    The null-key row of the stop facts is excluded because it aggregates across trains and stations.
    """
    bronze = with_route_key(TRAIN_RUNS.read(spark, data_dir))
    trains = build_route_summaries(bronze, DEFAULT_CORRIDOR.longest_code)
    return corridor.summarize_recorded_causes(stop_facts(bronze, keyless=False), trains)


def train_running_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each train's weekly service pattern, with its missing and extra dates."""
    return calendars.infer_service_calendars(TRAIN_RUNS.read(spark, data_dir))


def operator_punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up punctuality by operator, category and month, with subtotals."""
    return punctuality.compute_operator_rollup(TRAIN_RUNS.read(spark, data_dir))


def worst_trains_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trains by total minutes late, per week and category."""
    return punctuality.rank_most_delayed_trains(TRAIN_RUNS.read(spark, data_dir))


def rolling_train_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each train's final delay metrics over rolling 7-day and 28-day windows."""
    return punctuality.compute_rolling_punctuality(TRAIN_RUNS.read(spark, data_dir))


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each train's streaks of consecutive late runs."""
    return punctuality.find_lateness_streaks(TRAIN_RUNS.read(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fully and partially cancelled runs per day and category."""
    return punctuality.summarize_cancellations(TRAIN_RUNS.read(spark, data_dir))


def station_daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's daily arrival scorecard and read it back."""
    runs = TRAIN_RUNS.read(spark, data_dir)
    station_lookup = STATIONS.read(spark, data_dir)
    scorecard = stations.build_daily_scorecard(runs, station_lookup)
    return Warehouse.scratch(spark).replace(STATION_SCORECARD, scorecard)


def station_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail delay percentiles per station."""
    return stations.compute_delay_percentiles(TRAIN_RUNS.read(spark, data_dir))


def local_hour_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays per commuter line by local weekday and hour."""
    return stations.compute_local_hour_profile(TRAIN_RUNS.read(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay quantiles per station, monthly and overall."""
    return sketches.compute_delay_quantiles(TRAIN_RUNS.read(spark, data_dir))


def approx_distinct_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of each station's distinct trains, then merge by week and overall."""
    daily_sketches = sketches.build_daily_train_sketches(
        TRAIN_RUNS.read(spark, data_dir)
    )
    return sketches.estimate_distinct_trains(
        Warehouse.scratch(spark).replace(TRAIN_SKETCHES, daily_sketches)
    )


def approx_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station-days that account for a large share of all late events."""
    return sketches.find_delay_hotspots(TRAIN_RUNS.read(spark, data_dir))


def segment_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and scheduled running times on each segment."""
    return operations.compute_running_times(TRAIN_RUNS.read(spark, data_dir))


def timetable_margin_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a running time adjustment for each segment that covers 90% of its legs."""
    return operations.recommend_margins(TRAIN_RUNS.read(spark, data_dir))


def station_dwell_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual dwell times at each station."""
    return operations.compute_dwell_overruns(TRAIN_RUNS.read(spark, data_dir))


def line_headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways, bunching and expected wait time for each commuter line."""
    return operations.compute_headways(TRAIN_RUNS.read(spark, data_dir))


def train_ready_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crew readiness lead times and late departures."""
    return operations.summarize_crew_readiness(TRAIN_RUNS.read(spark, data_dir))


def track_occupancy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overlapping train visits recorded on the same station track."""
    return occupancy.count_track_conflicts(TRAIN_RUNS.read(spark, data_dir))


def peak_trains_in_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently active trains per hour."""
    return occupancy.count_active_trains(TRAIN_RUNS.read(spark, data_dir))


def delay_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute delay minutes to their recorded causes."""
    return causes.attribute_delays(TRAIN_RUNS.read(spark, data_dir))


def cause_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between delay causes that co-occur in a run."""
    return causes.mine_cause_rules(TRAIN_RUNS.read(spark, data_dir))


def stations_passed_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative list of departure stations at each departure of a run."""
    return routes.compute_route_progress(TRAIN_RUNS.read(spark, data_dir))


def train_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each train's route, category and operator history and read it back."""
    history = routes.build_route_history(TRAIN_RUNS.read(spark, data_dir))
    return Warehouse.scratch(spark).replace(ROUTE_HISTORY, history)


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct routes for each origin and terminus pair."""
    return routes.rank_route_variants(TRAIN_RUNS.read(spark, data_dir))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of routes with similar station sets."""
    return routes.find_similar_routes(TRAIN_RUNS.read(spark, data_dir))


def fill_missing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute delays for unmeasured events."""
    return estimates.interpolate_delays(TRAIN_RUNS.read(spark, data_dir))


def live_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each source's live estimates against the actual times."""
    return estimates.compute_estimate_accuracy(STOP_REPORTS.read(spark, data_dir))
